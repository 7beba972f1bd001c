SELECT isin, caev, ex_date, source, gross_rate, currency
FROM valid_records
QUALIFY count(DISTINCT gross_rate) OVER (PARTITION BY isin, caev, ex_date) > 1
