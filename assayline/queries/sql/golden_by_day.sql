-- Masters every load day afresh, from all rows loaded by its end.
SELECT DISTINCT ON (load_date, isin, caev, ex_date)
       load_date, day_no, next_date,
       isin, caev, ex_date, record_date, pay_date, gross_rate, currency, source AS golden_source, source_ref
FROM (
    SELECT * FROM load_days JOIN checked_versions ON timezone('UTC', ingest_ts)::DATE <= load_date
    QUALIFY recency = min(recency) OVER (PARTITION BY load_date, source, source_ref)
)
WHERE len(errors) = 0
ORDER BY priority, received_ts DESC NULLS LAST, source_ref NULLS FIRST
