SELECT load_date, row_number() OVER days AS day_no, lead(load_date) OVER days AS next_date
FROM (SELECT DISTINCT timezone('UTC', ingest_ts)::DATE AS load_date FROM silver_records)
WINDOW days AS (ORDER BY load_date)
