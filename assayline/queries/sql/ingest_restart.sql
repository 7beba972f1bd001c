SELECT source, source_file, count(*) AS bronze_rows, count(*) AS silver_rows FROM silver_records GROUP BY ALL
