SELECT file_path, CASE WHEN json_type(listed) = 'ARRAY' THEN json_extract(listed, '$[*]') END AS elements
FROM (
    SELECT file_path,
           json_extract(CASE WHEN json_valid(response_json) THEN response_json END, '$.document.elements') AS listed
    FROM term_sheet_parses
)
