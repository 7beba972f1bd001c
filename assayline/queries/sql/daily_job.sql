SELECT DISTINCT ON (isin, caev, ex_date) * EXCLUDE (version, change_type) FROM publish_change_log ORDER BY version DESC
