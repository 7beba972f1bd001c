SELECT file_path, field, extracted_value, route
FROM (SELECT file_path, terms.* FROM term_extractions)
UNPIVOT (extracted_value FOR field IN (COLUMNS(* EXCLUDE (file_path))))
LEFT JOIN term_sheet_text USING (file_path)
LEFT JOIN term_sheet_routing USING (file_path)
WHERE trim(extracted_value, ' ') <> ''
  AND NOT coalesce(contains(
          translate(replace(ts_text, '&amp;', '&'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
          translate(trim(extracted_value, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')), false)
