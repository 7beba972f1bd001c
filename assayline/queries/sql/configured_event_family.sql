SELECT DISTINCT ON (isin, ex_date)
       isin, 'INTR' AS caev, ex_date, record_date, pay_date, gross_rate, currency, source AS golden_source, source_ref,
       count(DISTINCT pay_date) OVER (PARTITION BY isin, ex_date) > 1 AS in_conflict
FROM checked_records
WHERE source || ':' || event_code IN ('DEPOSITARY:INTR', 'ISSUER:INTEREST', 'EXCHANGE:20')
  AND NOT list_has_any(errors, ['ISIN_INVALID', 'DATE_MISSING', 'DATE_ORDER', 'CCY_INVALID'])
  AND gross_rate > 0
ORDER BY list_position(['ISSUER', 'DEPOSITARY', 'EXCHANGE'], source), received_ts DESC NULLS LAST,
         source_ref NULLS FIRST
