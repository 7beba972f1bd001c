SELECT request_id, isin, fetched_ts, lag(lei) OVER lookups AS old_lei, lei AS new_lei,
       CASE WHEN old_lei IS NULL THEN 'GAINED' WHEN lei IS NULL THEN 'LOST' ELSE 'REPLACED' END AS change_type
FROM parse_lei_responses
WINDOW lookups AS (PARTITION BY isin ORDER BY fetched_ts, request_id)
QUALIFY row_number() OVER lookups > 1 AND old_lei IS DISTINCT FROM new_lei
