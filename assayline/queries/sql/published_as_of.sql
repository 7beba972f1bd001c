SELECT DISTINCT ON (isin, caev, ex_date) * EXCLUDE (version, change_type), version AS changed_in_version
FROM publish_change_log
WHERE version <= 2
ORDER BY version DESC
