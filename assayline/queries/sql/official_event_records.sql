SELECT DISTINCT ON (official_ref) * EXCLUDE (received_ts)
FROM (
    SELECT max(regexp_extract(block, ':20C::COAF//([^[:space:]]+)', 1)) AS official_ref,
           isin, caev, ex_date, record_date, pay_date, gross_rate, currency, source_ref, received_ts
    FROM current_messages
    GROUP BY ALL
)
WHERE official_ref <> ''
ORDER BY received_ts DESC, source_ref
