SELECT TIMESTAMPTZ '2027-01-01 00:00:00+00' AS run_ts, count(*) AS records_in,
       count(*) FILTER (len(errors) = 0) AS records_valid, records_in - records_valid AS records_quarantined,
       (100000 * records_valid // nullif(records_in, 0) + 5) // 10 / 100 AS stp_pct,
       (SELECT count(*) FROM golden_records) AS golden_events
FROM checked_records
