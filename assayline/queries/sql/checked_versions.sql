-- Every silver row with its errors. Equal versions of a record share a recency, and the latest has 1.
SELECT *,
       IF(coalesce(isin, '') IN (SELECT isin FROM valid_isins), [], ['ISIN_INVALID'])
       || IF(caev IS NULL, ['UNMAPPED_EVENT'], [])
       || IF(list_count([ex_date, record_date, pay_date]) < 3, ['DATE_MISSING'], [])
       || IF(ex_date > record_date OR record_date > pay_date, ['DATE_ORDER'], [])
       || IF(isodow(ex_date) > 5, ['EX_DATE_WEEKEND'], [])
       || IF(caev IS NULL OR gross_rate > 0, [], ['RATE_INVALID'])
       || IF(regexp_full_match(currency, '[A-Z]{3}'), [], ['CCY_INVALID']) AS errors,
       dense_rank() OVER (
           PARTITION BY source, source_ref
           ORDER BY received_ts DESC NULLS LAST, isin DESC NULLS LAST, event_code DESC NULLS LAST,
                    ex_date DESC NULLS LAST, record_date DESC NULLS LAST, pay_date DESC NULLS LAST,
                    gross_rate DESC NULLS LAST, currency DESC NULLS LAST
       ) AS recency
FROM (
    SELECT *,
           CASE WHEN source || ':' || event_code IN ('DEPOSITARY:DVCA', 'ISSUER:CASH_DIV', 'EXCHANGE:10') THEN 'DVCA'
                WHEN source || ':' || event_code IN ('DEPOSITARY:LIQU', 'ISSUER:LIQUIDATION') THEN 'LIQU' END AS caev,
           list_position(['DEPOSITARY', 'ISSUER', 'EXCHANGE'], source) AS priority
    FROM silver_records
)
