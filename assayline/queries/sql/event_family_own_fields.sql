SELECT DISTINCT ON (isin, ex_date)
       isin, 'SPLF' AS caev, ex_date, record_date, pay_date, participation, processing_status,
       source AS golden_source, source_ref,
       count(DISTINCT record_date) OVER (PARTITION BY isin, ex_date) > 1 AS in_conflict
FROM (
    SELECT DISTINCT ON (record.source, record.source_ref) record.*,
           nullif(regexp_extract(block, ':22F::CAMV//([^[:space:]]+)', 1), '') AS participation,
           nullif(regexp_extract(block, ':25D::PROC//([^[:space:]]+)', 1), '') AS processing_status
    FROM checked_records AS record
    LEFT JOIN parsed_messages AS sent
    ON (sent.source, sent.source_ref, sent.isin, sent.event_code, sent.ex_date, sent.record_date, sent.pay_date,
        sent.gross_rate, sent.currency, sent.received_ts) IS NOT DISTINCT FROM
       (record.source, record.source_ref, record.isin, record.event_code, record.ex_date, record.record_date,
        record.pay_date, record.gross_rate, record.currency, record.received_ts)
    ORDER BY participation DESC NULLS LAST, processing_status DESC NULLS LAST
)
WHERE source || ':' || event_code IN ('DEPOSITARY:SPLF', 'ISSUER:SPLIT', 'EXCHANGE:30')
  AND NOT list_has_any(errors, ['ISIN_INVALID', 'DATE_MISSING', 'DATE_ORDER', 'EX_DATE_WEEKEND'])
  AND processing_status IS DISTINCT FROM 'PREU'
ORDER BY priority, received_ts DESC NULLS LAST, source_ref NULLS FIRST
