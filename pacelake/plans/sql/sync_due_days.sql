WITH progress AS (
    SELECT athlete_id,
        coalesce((
            SELECT max(doc_date)
            FROM daily_docs d
            WHERE d.athlete_id = a.athlete_id AND kind = 'sleep_data' AND doc_date <= DATE '2025-03-14'
        ), DATE '2025-03-13') AS last_extracted
    FROM (SELECT athlete_id FROM athletes UNION SELECT athlete_id FROM daily_docs) a
), kinds AS (
    SELECT *, unnest(['sleep_data', 'health_telemetry', 'hydration']) AS kind,
        DATE '2025-03-14' - unnest([1, 1, 7]) AS refresh_start
    FROM progress
), days AS (
    SELECT *,
        unnest(generate_series(least(last_extracted, refresh_start), DATE '2025-03-14', INTERVAL 1 DAY))::DATE
            AS date
    FROM kinds
)
SELECT athlete_id, kind, date, if(landed, 'refresh', 'missing') AS reason, last_extracted
FROM days
LEFT JOIN (SELECT DISTINCT athlete_id, kind, doc_date AS date, true AS landed FROM daily_docs)
    USING (athlete_id, kind, date)
WHERE landed IS NULL OR date >= refresh_start
