SELECT v.* EXCLUDE (priority, recency), sources IS NOT NULL AS event_is_golden
FROM checked_versions AS v LEFT JOIN event_sources USING (isin, caev, ex_date)
WHERE coalesce(source_ref, '') = ''
