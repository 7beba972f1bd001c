SELECT *, CASE WHEN valid_to = lead(valid_from) OVER (PARTITION BY isin, caev, ex_date ORDER BY valid_from)
               THEN 'CHANGED' WHEN valid_to IS NOT NULL THEN 'WITHDRAWN' END AS end_reason
FROM (
    SELECT unnest(golden), min(load_date) AS valid_from, last(next_date ORDER BY day_no) AS valid_to
    FROM (
        SELECT *, day_no - row_number() OVER (PARTITION BY golden ORDER BY day_no) AS stretch
        FROM (
            SELECT load_date, day_no, next_date, struct_pack(
                isin, caev, ex_date, record_date, pay_date, gross_rate, currency, golden_source, source_ref
            ) AS golden
            FROM golden_by_day
        )
    )
    GROUP BY golden, stretch
)
