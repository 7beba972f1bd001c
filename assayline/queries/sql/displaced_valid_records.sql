SELECT DISTINCT ON (source, source_ref)
       source, source_ref, latest.errors, v.isin, v.caev, v.ex_date, v.pay_date, v.gross_rate, v.currency,
       v.received_ts AS valid_received_ts, sources IS NOT NULL AS still_golden
FROM checked_versions AS v
LEFT JOIN event_sources USING (isin, caev, ex_date)
JOIN checked_records AS latest USING (source, source_ref)
WHERE source_ref <> '' AND len(v.errors) = 0 AND len(latest.errors) > 0
ORDER BY recency
