SELECT source, source_file, rows_in, rows_valid, (100000 * rows_valid // rows_in + 5) // 10 / 100 AS stp_pct,
       stp_pct < 80 AS below_threshold, top_error
FROM (
    SELECT source, source_file, count(*) AS rows_in, count(*) FILTER (len(errors) = 0) AS rows_valid
    FROM checked_versions
    GROUP BY ALL
)
LEFT JOIN (
    SELECT DISTINCT ON (source, source_file) source, source_file, top_error
    FROM (SELECT source, source_file, unnest(errors) AS top_error FROM checked_versions)
    GROUP BY ALL
    ORDER BY count(*) DESC, top_error
) USING (source, source_file)
