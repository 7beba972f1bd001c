SELECT source, source_ref, errors,
       (isin, event_code, ex_date, record_date, pay_date, gross_rate, currency, received_ts) AS content,
       CASE WHEN len(errors) > 0 THEN 'QUARANTINED'
            WHEN EXISTS (
                SELECT 1 FROM golden_records AS golden
                WHERE golden_source = source AND golden.source_ref IS NOT DISTINCT FROM record.source_ref
            ) THEN 'GOLDEN' ELSE 'OUTRANKED' END AS outcome
FROM checked_records AS record
