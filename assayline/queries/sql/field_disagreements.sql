SELECT isin, caev, ex_date, field, count(DISTINCT reported) AS distinct_values,
       count(*) FILTER (reported = trusted) AS agreeing_records,
       count(*) FILTER (reported <> trusted) AS differing_records,
       list_sort(list(DISTINCT source) FILTER (reported <> trusted)) AS differing_sources
FROM (
    SELECT isin, caev, ex_date, source,
           unnest(['record_date', 'pay_date', 'gross_rate', 'currency']) AS field,
           unnest([v.record_date::TEXT, v.pay_date::TEXT, v.gross_rate::TEXT, v.currency]) AS reported,
           unnest([g.record_date::TEXT, g.pay_date::TEXT, g.gross_rate::TEXT, g.currency]) AS trusted
    FROM valid_records AS v JOIN golden_records AS g USING (isin, caev, ex_date)
)
GROUP BY ALL
HAVING differing_records > 0
