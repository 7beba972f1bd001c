SELECT * EXCLUDE (caev, priority, errors) FROM checked_records
