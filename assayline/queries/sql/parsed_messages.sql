SELECT 'DEPOSITARY' AS source,
       regexp_extract(block, ':20C::CORP//([^[:space:]]+)', 1) AS source_ref,
       upper(regexp_extract(block, ':35B:ISIN ([^[:space:]]+)', 1)) AS isin,
       regexp_extract(block, ':22F::CAEV//([^[:space:]]+)', 1) AS event_code,
       days[1] AS ex_date, days[2] AS record_date, days[3] AS pay_date,
       CASE WHEN regexp_matches(amount, '\d') THEN TRY_CAST(amount AS DECIMAL(18, 6)) END AS gross_rate,
       regexp_extract(block, ':92F::GRSS//([A-Z]{3})', 1) AS currency,
       ingest_ts AS received_ts, source_file, ingest_ts, block
FROM (
    SELECT *,
           [try_strptime(regexp_extract(block, ':98A::' || tag || '//(\d{8})', 1), '%Y%m%d')::DATE
            FOR tag IN ['XDTE', 'RDTE', 'PAYD']] AS days,
           replace(regexp_extract(block, ':92F::GRSS//[A-Z]{3}([\d,.]+)', 1), ',', '.') AS amount
    FROM bronze_depositary
)
