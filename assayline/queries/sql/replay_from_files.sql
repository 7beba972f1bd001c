SELECT * FROM golden_records_before_20260701
