-- The valid records, each with the official reference that its own messages carry.
SELECT * FROM valid_records
LEFT JOIN (
    SELECT source, source_ref, min(nullif(regexp_extract(block, ':20C::COAF//([^[:space:]]+)', 1), '')) AS carried
    FROM current_messages GROUP BY ALL
) USING (source, source_ref)
