SELECT isin, caev, ex_date, list(DISTINCT source) AS sources FROM valid_records GROUP BY ALL
