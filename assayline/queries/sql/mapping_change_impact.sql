-- The exchange is the least trusted source, so mapping its code can only add events that nobody else reported.
SELECT DISTINCT ON (isin, ex_date)
       'INSERT' AS change_type, isin, 'LIQU' AS caev, ex_date, record_date, pay_date, gross_rate, currency,
       source AS golden_source, source_ref
FROM checked_records ANTI JOIN (SELECT * FROM golden_records WHERE caev = 'LIQU') USING (isin, ex_date)
WHERE source = 'EXCHANGE' AND event_code = '90' AND errors = ['UNMAPPED_EVENT'] AND gross_rate > 0
ORDER BY received_ts DESC NULLS LAST, source_ref NULLS FIRST
