-- The row that counts for each instrument and snapshot, with the date of the next snapshot.
SELECT DISTINCT ON (snapshot_date, isin) *
FROM (SELECT * REPLACE (upper(trim(isin, ' ')) AS isin) FROM instrument_snapshots)
JOIN (
    SELECT snapshot_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
    FROM instrument_snapshots
    GROUP BY snapshot_date
) USING (snapshot_date)
WHERE isin <> ''
ORDER BY instrument_name DESC NULLS LAST, currency DESC NULLS LAST, instrument_type DESC NULLS LAST
