SELECT g.isin, g.caev, g.ex_date, golden_source, g.source_ref, source_file, ingest_ts,
       count(*) AS rows_in_file, min(recency) = 1 AS carries_winner
FROM golden_records AS g
JOIN checked_versions AS v ON v.source = g.golden_source AND v.source_ref IS NOT DISTINCT FROM g.source_ref
GROUP BY ALL
