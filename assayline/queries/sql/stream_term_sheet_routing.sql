SELECT file_path, ts_id, ingest_ts, errors, route FROM term_sheet_file_intake JOIN term_sheet_files USING (file_path)
