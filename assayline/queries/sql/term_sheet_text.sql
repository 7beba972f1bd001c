SELECT file_path, upper(regexp_extract(file_path, '/(ts\d+)_', 1)) AS ts_id,
       CASE WHEN elements IS NOT NULL
            THEN coalesce(array_to_string([json_extract_string(element, '$.content') FOR element IN elements], chr(10)),
                '')
       END AS ts_text
FROM parsed_documents
