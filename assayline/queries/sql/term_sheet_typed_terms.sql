SELECT * EXCLUDE (read_by) FROM typed_terms WHERE read_by = 'model'
