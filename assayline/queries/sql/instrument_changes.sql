SELECT coalesce(b.snapshot_date, a.next_date) AS snapshot_date, coalesce(a.isin, b.isin) AS isin,
       CASE WHEN a.isin IS NULL THEN 'ADDED' WHEN b.isin IS NULL THEN 'REMOVED' ELSE 'CHANGED' END AS change_type,
       a.instrument_name AS old_name, b.instrument_name AS new_name,
       a.currency AS old_currency, b.currency AS new_currency,
       a.instrument_type AS old_type, b.instrument_type AS new_type
FROM instrument_entries AS a FULL JOIN instrument_entries AS b ON a.isin = b.isin AND a.next_date = b.snapshot_date
WHERE coalesce(b.snapshot_date, a.next_date) > (SELECT min(snapshot_date) FROM instrument_snapshots)
  AND [a.isin, a.instrument_name, a.currency, a.instrument_type]
      IS DISTINCT FROM [b.isin, b.instrument_name, b.currency, b.instrument_type]
