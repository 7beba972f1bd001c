SELECT source, coalesce(month, 'ALL') AS load_month, count(*) AS rows_in,
       count(DISTINCT nullif(isin, '')) AS instruments, count(DISTINCT nullif(source_ref, '')) AS records
FROM (SELECT *, strftime(timezone('UTC', ingest_ts), '%Y-%m') AS month FROM silver_records)
GROUP BY source, ROLLUP (month)
