SELECT source, count(*) AS records_in, count(golden_source) AS records_valid,
       (100000 * records_valid // records_in + 5) // 10 / 100 AS stp_pct,
       count(DISTINCT event) AS events_reported,
       count(DISTINCT event) FILTER (len(sources) = 1) AS sole_events,
       count(DISTINCT event) FILTER (golden_source = source) AS events_won,
       count(*) FILTER (c.gross_rate <> g.gross_rate) AS rates_overruled
FROM checked_records AS c
LEFT JOIN (
    SELECT *, concat_ws(' ', isin, caev, ex_date) AS event
    FROM golden_records JOIN event_sources USING (isin, caev, ex_date)
) AS g ON g.event = IF(len(c.errors) = 0, concat_ws(' ', c.isin, c.caev, c.ex_date), NULL)
GROUP BY source
