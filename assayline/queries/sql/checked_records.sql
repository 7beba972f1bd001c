SELECT DISTINCT * EXCLUDE (source_file, ingest_ts, recency) FROM checked_versions WHERE recency = 1
