SELECT source, caev, ex_date - timezone('UTC', min(ingest_ts))::DATE AS notice
FROM checked_versions
WHERE len(errors) = 0
GROUP BY source, isin, caev, ex_date
