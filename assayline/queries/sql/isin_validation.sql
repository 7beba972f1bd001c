SELECT isin, coalesce(isin, '') IN (SELECT isin FROM valid_isins) AS is_valid, occurrences
FROM (SELECT isin, count(*) AS occurrences FROM instrument_snapshots GROUP BY isin)
