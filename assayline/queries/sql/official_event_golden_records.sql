SELECT official_ref, isin, caev, ex_date, record_date, pay_date, gross_rate, currency,
       source AS golden_source, source_ref,
       CASE WHEN official_ref IS NOT NULL THEN 'OFFICIAL' WHEN len(candidates) > 0 THEN 'AMBIGUOUS'
            ELSE 'UNREFERENCED' END AS match_status,
       count(*) OVER members AS valid_records, count(DISTINCT gross_rate) OVER members > 1 AS in_conflict
FROM (
    SELECT *, list_distinct(list(carried) OVER (PARTITION BY isin, caev, ex_date)) AS candidates,
           list_distinct(list(carried) OVER (PARTITION BY isin, caev, ex_date, gross_rate, currency)) AS fitting,
           CASE WHEN carried IS NOT NULL THEN carried WHEN len(candidates) = 1 THEN candidates[1]
                WHEN len(fitting) = 1 THEN fitting[1] END AS official_ref
    FROM referenced_records
)
WINDOW members AS (PARTITION BY isin, coalesce(official_ref, caev || ' ' || ex_date))
QUALIFY row_number() OVER (members ORDER BY priority, received_ts DESC NULLS LAST, source_ref NULLS FIRST) = 1
