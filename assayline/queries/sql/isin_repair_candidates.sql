-- Tries every character in every position.
SELECT *, count(*) OVER (PARTITION BY source, source_ref) AS candidates
FROM (
    SELECT source, source_ref, isin,
           isin[:differing_position - 1] || unnest(string_split('0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ', ''))
           || isin[differing_position + 1:] AS candidate_isin,
           differing_position
    FROM (
        SELECT *, unnest(range(1, 13))::INTEGER AS differing_position
        FROM checked_records
        WHERE list_contains(errors, 'ISIN_INVALID') AND length(isin) = 12
    )
)
WHERE candidate_isin IN (SELECT isin FROM instrument_entries INTERSECT SELECT isin FROM valid_isins)
