SELECT golden.*, in_conflict, len(reported_values) AS valid_records
FROM golden_records AS golden JOIN reconciliation USING (isin, caev, ex_date)
