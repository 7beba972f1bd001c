WITH RECURSIVE mentions AS (
    SELECT DISTINCT source, source_ref, {'isin': isin, 'caev': caev, 'ex_date': ex_date} AS event
    FROM checked_versions
    WHERE source_ref <> '' AND len(errors) = 0
), links AS (
    SELECT DISTINCT one.event, other.event AS neighbour
    FROM mentions AS one JOIN mentions AS other USING (source, source_ref)
), reach AS (
    SELECT event, neighbour FROM links
    UNION SELECT reach.event, links.neighbour FROM reach JOIN links ON links.event = reach.neighbour
)
SELECT event.isin, event.caev, event.ex_date,
       smallest.isin AS group_isin, smallest.caev AS group_caev, smallest.ex_date AS group_ex_date, group_size,
       event IN (SELECT {'isin': isin, 'caev': caev, 'ex_date': ex_date} FROM golden_records) AS is_golden
FROM (SELECT event, min(neighbour) AS smallest, count(*) AS group_size FROM reach GROUP BY ALL)
