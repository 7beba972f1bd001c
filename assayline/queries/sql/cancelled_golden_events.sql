SELECT DISTINCT isin, caev, ex_date, source_ref, golden.gross_rate, received_ts AS cancelled_at,
       golden.valid_records - 1 AS other_valid_records
FROM stream_golden_refresh AS golden JOIN current_messages USING (isin, caev, ex_date, source_ref)
WHERE golden_source = 'DEPOSITARY' AND starts_with(string_split(block, ':23G:')[2], 'CANC')
