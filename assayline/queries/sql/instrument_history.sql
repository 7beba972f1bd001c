SELECT isin, min(snapshot_date) AS valid_from, last(next_date ORDER BY snapshot_date) AS valid_to,
       instrument_name, currency, instrument_type
FROM (
    SELECT *, count(change_type) OVER (PARTITION BY isin ORDER BY snapshot_date) AS changes_so_far
    FROM instrument_entries LEFT JOIN instrument_changes USING (isin, snapshot_date)
)
GROUP BY isin, changes_so_far, instrument_name, currency, instrument_type
