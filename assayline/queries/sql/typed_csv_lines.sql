SELECT source, trim(source_ref, ' ') AS source_ref, upper(trim(isin, ' ')) AS isin, trim(event_code, ' ') AS event_code,
       days[1] AS ex_date, days[2] AS record_date, days[3] AS pay_date,
       CASE WHEN regexp_full_match(amount, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN TRY_CAST(amount AS DECIMAL(18, 6)) END AS gross_rate,
       upper(trim(currency, ' ')) AS currency,
       TRY_CAST(sent.day || ' ' || coalesce(nullif(sent.minute, ''), '00:00') || coalesce(nullif(sent.second, ''),
           ':00')
                || coalesce(nullif(sent.zone, ''), 'Z') AS TIMESTAMPTZ) AS received_ts,
       source_file, ingest_ts
FROM (
    SELECT *, replace(trim(gross_rate, ' '), ',', '.') AS amount,
           regexp_extract(received_ts, '^(\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d)(:\d\d(?:\.\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?$',
                          ['day', 'minute', 'second', 'zone']) AS sent
    FROM (
        SELECT 'ISSUER' AS source, *,
               [try_strptime(regexp_extract(written, '^\d\d/\d\d/\d{4}$'), '%d/%m/%Y')::DATE
                FOR written IN [ex_date, record_date, pay_date]] AS days
        FROM issuer_feed
        UNION ALL
        SELECT 'EXCHANGE', *,
               [try_strptime(regexp_extract(written, '^\d{8}$'), '%Y%m%d')::DATE
                   FOR written IN [ex_date, record_date, pay_date]]
        FROM exchange_feed
    )
)
