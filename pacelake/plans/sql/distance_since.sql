SELECT athlete_id, coalesce(sum(metres), 0) / 1000 AS km
FROM (
    SELECT athlete_id, activity_id, max(distance) AS metres
    FROM run_samples
    WHERE ts >= DATE '2025-01-01'
    GROUP BY ALL
)
FULL JOIN athletes USING (athlete_id)
GROUP BY athlete_id
