SELECT isin, caev, ex_date,
       unnest([name FOR name IN ['DEPOSITARY', 'ISSUER', 'EXCHANGE'] IF NOT list_contains(sources, name)]) AS source
FROM event_sources
