SELECT DISTINCT ON (isin, caev, ex_date)
       isin, caev, ex_date, record_date, pay_date, gross_rate, currency, source AS golden_source, source_ref
FROM valid_records
ORDER BY priority, received_ts DESC NULLS LAST, source_ref NULLS FIRST
