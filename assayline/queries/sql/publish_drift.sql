SELECT isin, caev, ex_date, IF(g.isin IS NULL, 'WITHDRAWN', 'STALE') AS drift,
       list_filter(['record_date', 'currency', 'golden_source', 'source_ref', 'entity_name'],
                   lambda name, place: g.isin IS NOT NULL
                       AND [p.record_date::TEXT, p.currency, p.golden_source, p.source_ref, p.entity_name][place]
                           IS DISTINCT FROM [g.record_date::TEXT, g.currency, g.golden_source, g.source_ref,
                               g.entity_name][place]
       ) AS stale_columns,
       p.golden_source AS published_source, p.source_ref AS published_ref
FROM daily_job AS p LEFT JOIN golden_with_lei AS g USING (isin, caev, ex_date)
WHERE drift = 'WITHDRAWN' OR len(stale_columns) > 0
