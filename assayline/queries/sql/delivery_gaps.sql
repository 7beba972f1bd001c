WITH delivered AS (
    SELECT 'DEPOSITARY' AS source, timezone('UTC', ingest_ts)::DATE AS day FROM depositary_files
    UNION SELECT 'ISSUER', timezone('UTC', ingest_ts)::DATE FROM issuer_feed
    UNION SELECT 'EXCHANGE', timezone('UTC', ingest_ts)::DATE FROM exchange_feed
), expected AS (
    SELECT unnest(['DEPOSITARY', 'ISSUER', 'EXCHANGE']) AS source, day
    FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM delivered)
    WHERE isodow(day) <= 5
)
SELECT source, min(day) AS first_day, max(day) AS last_day, count(*)::INTEGER AS missed_days
FROM (
    SELECT source, day, delivered.day IS NULL AS missed,
           count(delivered.day) OVER (PARTITION BY source ORDER BY day) AS deliveries_so_far
    FROM expected LEFT JOIN delivered USING (source, day)
)
WHERE missed
GROUP BY source, deliveries_so_far
