SELECT file_path, row_no, row_label, field, flagged
FROM (
    SELECT file_path, generate_subscripts(found, 1)::INTEGER AS row_no,
           regexp_extract(unnest(found), '(?is)<t[dh](\s[^>]*)?>(.*?)</t[dh]\s*>', 2)
               .regexp_replace('<[^>]*>', '', 'g').regexp_replace('^[[:space:]]+|[[:space:]]+$', '', 'g') AS row_label
    FROM (
        SELECT file_path,
               [json_extract_string(element, '$.content') FOR element IN elements
                IF json_extract_string(element, ['$.type', '$.page_id']) = ['table', '0']] AS tables,
               regexp_extract_all(tables[1], '(?is)<tr(\s[^>]*)?>(.*?)</tr\s*>', 2) AS found
        FROM parsed_documents
    )
)
JOIN term_sheet_review_fields USING (file_path)
WHERE starts_with(lower(row_label), lower(label))
