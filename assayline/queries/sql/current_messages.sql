-- The depositary messages whose values are the valid, latest version of their record.
SELECT record.*, block
FROM valid_records AS record
JOIN parsed_messages
USING (source, source_ref, isin, event_code, ex_date, record_date, pay_date, gross_rate, currency, received_ts)
