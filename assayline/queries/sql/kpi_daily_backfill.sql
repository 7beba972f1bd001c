-- Decides every day afresh, from all rows loaded by its end.
SELECT load_date, count(*) AS records_in, count(*) FILTER (state.is_valid) AS records_valid,
       records_in - records_valid AS records_quarantined,
       (100000 * records_valid // records_in + 5) // 10 / 100 AS stp_pct,
       count(DISTINCT state.event) FILTER (state.is_valid) AS golden_events, stp_pct < 80 AS fired
FROM (
    SELECT load_date, arg_min({'is_valid': len(errors) = 0, 'event': (isin, caev, ex_date)}, recency) AS state
    FROM (SELECT DISTINCT timezone('UTC', ingest_ts)::DATE AS load_date FROM silver_records)
    JOIN checked_versions ON timezone('UTC', ingest_ts)::DATE <= load_date
    GROUP BY load_date, source, source_ref
)
GROUP BY load_date
