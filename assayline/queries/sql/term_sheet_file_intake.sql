SELECT * EXCLUDE (read_by), IF(len(errors) = 0, 'AUTO_ACCEPT', 'REVIEW') AS route FROM routed_terms
WHERE read_by = 'label'
