SELECT request_id, isin, fetched_ts,
       json_extract_string(body, '$.data[0].attributes.lei') AS lei,
       json_extract_string(body, '$.data[0].attributes.entity.legalName.name') AS entity_name,
       coalesce(json_array_length(body, '$.data'), 0)::BIGINT AS match_count
FROM (SELECT *, CASE WHEN json_valid(response_body) THEN response_body END AS body FROM lei_responses)
WHERE http_status = 200
