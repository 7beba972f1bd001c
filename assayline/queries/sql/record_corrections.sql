SELECT source, source_ref, version_no, received_ts, previous_received_ts,
       list_filter(['isin', 'event_code', 'ex_date', 'record_date', 'pay_date', 'gross_rate', 'currency'],
                   lambda name, place: content[place] IS DISTINCT FROM earlier[place]) AS changed_fields
FROM (
    SELECT *, CAST(row_number() OVER history AS INTEGER) AS version_no,
           lag(received_ts) OVER history AS previous_received_ts, lag(content) OVER history AS earlier
    FROM (
        SELECT DISTINCT source, source_ref, recency, received_ts,
               [isin, event_code, ex_date::TEXT, record_date::TEXT, pay_date::TEXT, gross_rate::TEXT,
                   currency] AS content
        FROM checked_versions
        WHERE source_ref <> ''
    )
    WINDOW history AS (PARTITION BY source, source_ref ORDER BY recency DESC)
)
WHERE version_no > 1 AND len(changed_fields) > 0
