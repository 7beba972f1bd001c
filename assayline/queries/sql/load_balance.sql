SELECT source, rows_in, superseded, unkeyed_dropped, records_in - records_valid AS quarantined,
       records_valid - events_won AS outranked, events_won AS golden
FROM source_scorecard
JOIN (
    SELECT source, sum(copies)::BIGINT AS rows_in,
           sum(IF(source_ref <> '', copies - 1, 0))::BIGINT AS superseded,
           sum(IF(source_ref <> '', 0, copies - 1))::BIGINT AS unkeyed_dropped
    FROM (SELECT source, source_ref, count(*) AS copies FROM silver_records GROUP BY ALL)
    GROUP BY source
) USING (source)
