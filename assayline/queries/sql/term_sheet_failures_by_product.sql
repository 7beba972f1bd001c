SELECT title, check_code, count(*) AS failed_documents, count(*) FILTER (failed_checks = 1) AS only_failure,
       product_documents
FROM (
    SELECT title, failed_checks, unnest(errors) AS check_code, count(*) OVER (PARTITION BY title) AS product_documents
    FROM term_sheet_routing JOIN term_sheet_review USING (file_path)
)
GROUP BY ALL
