SELECT count(*) AS documents, count(*) FILTER (route = 'AUTO_ACCEPT') AS accepted,
       count(*) FILTER (route = 'REVIEW') AS review
FROM term_sheet_routing
