SELECT source, source_ref, errors, failing_since, was_valid,
       CAST(DATE '2027-01-01' - timezone('UTC', failing_since)::DATE AS INTEGER) AS age_days
FROM (
    SELECT source, source_ref, arg_max(errors, load_ts) AS errors, bool_or(len(errors) = 0) AS was_valid,
           min(load_ts) FILTER (fails_from_here) AS failing_since
    FROM (
        SELECT *,
               bool_and(len(errors) > 0) OVER (PARTITION BY source, source_ref ORDER BY load_ts DESC) AS fails_from_here
        FROM (
            SELECT loads.source, loads.source_ref, load_ts, arg_min(errors, recency) AS errors
            FROM (SELECT DISTINCT source, source_ref, ingest_ts AS load_ts FROM silver_records) AS loads
            JOIN checked_versions AS v
              ON v.source = loads.source AND v.source_ref IS NOT DISTINCT FROM loads.source_ref
              AND v.ingest_ts <= load_ts
            GROUP BY ALL
        )
    )
    GROUP BY ALL
)
WHERE len(errors) > 0
