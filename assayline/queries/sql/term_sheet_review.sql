SELECT file_path, ts_id, isin,
       CASE regexp_replace(sspa_code, '\D', '', 'g')
           WHEN '1230' THEN 'Barrier Reverse Convertible'
           WHEN '1260' THEN 'Express Certificate'
           WHEN '1300' THEN 'Tracker Certificate'
           WHEN '1320' THEN 'Bonus Certificate'
           WHEN '2100' THEN 'Warrant'
           WHEN '2210' THEN 'Mini-Future'
           WHEN '2300' THEN 'Constant Leverage Certificate'
           WHEN '' THEN sspa_code
           ELSE 'SSPA ' || regexp_replace(sspa_code, '\D', '', 'g')
       END AS product_name,
       IF(product_name <> '', product_name, 'Structured product') AS title,
       len(errors)::INTEGER AS failed_checks,
       IF(failed_checks = 0, 'Accepted automatically', 'Sent to analyst review') AS verdict,
       IF(failed_checks = 0, 'All 5 checks passed', failed_checks || ' of 5 checks failed') AS detail
FROM term_sheet_routing
