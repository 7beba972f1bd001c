SELECT g.isin, caev, ex_date, g.currency, instrument_name, instrument_type, i.currency AS instrument_currency,
       CASE WHEN i.isin IS NULL THEN 'UNKNOWN_INSTRUMENT'
            WHEN i.currency <> g.currency THEN 'CURRENCY_DIFFERS'
            ELSE 'OK' END AS check_result
FROM golden_records AS g
LEFT JOIN instrument_entries AS i
  ON i.isin = g.isin AND snapshot_date <= ex_date AND ex_date < coalesce(next_date, DATE 'infinity')
