SELECT file_path, CAST(row_number() OVER (PARTITION BY file_path ORDER BY place) AS INTEGER) AS element_no,
       element_type, content
FROM (
    SELECT file_path, place, IF(is_html AND span ILIKE '<table%', 'table', 'text') AS element_type,
           IF(is_html AND element_type = 'text', regexp_replace(span, '^<[^>]*>|</[^<>]*>$', '', 'g'), span) AS content
    FROM (
        SELECT file_path, is_html, unnest(spans) AS span, generate_subscripts(spans, 1) AS place
        FROM (
            SELECT file_path, ends_with(file_path, '.html') AS is_html, try(decode(file_bytes)) AS body,
                   IF(is_html,
                      regexp_extract_all(body, '(?is)<h1(\s[^>]*)?>.*?</h1\s*>|<h2(\s[^>]*)?>.*?</h2\s*>'
                                               || '|<p(\s[^>]*)?>.*?</p\s*>|<table(\s[^>]*)?>.*?</table\s*>'),
                      regexp_split_to_array(body, '\r?\n')) AS spans
            FROM term_sheet_files
        )
    )
)
WHERE regexp_matches(content, '[^[:space:]]')
