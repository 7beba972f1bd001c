SELECT isin,
       CASE WHEN count(request_id) = 0 THEN 'NEVER_ASKED' WHEN NOT bool_or(http_status = 200) THEN 'LOOKUP_FAILED'
            WHEN lei IS NULL THEN 'NO_MATCH' ELSE 'AMBIGUOUS' END AS reason,
       count(request_id) AS requests, max(fetched_ts) AS last_request_ts, golden_events
FROM instrument_lei
JOIN (SELECT isin, count(*) AS golden_events FROM golden_records GROUP BY isin) USING (isin)
LEFT JOIN lei_responses USING (isin)
WHERE lei IS NULL OR match_count > 1
GROUP BY isin, lei, golden_events
