SELECT isin, caev, ex_date, list_sort(list(DISTINCT official_ref)) AS official_refs,
       min(gross_rate) AS min_rate, max(gross_rate) AS max_rate
FROM (SELECT *, regexp_extract(block, ':20C::COAF//([^[:space:]]+)', 1) AS official_ref FROM current_messages)
WHERE official_ref <> ''
GROUP BY ALL
HAVING count(DISTINCT official_ref) > 1
