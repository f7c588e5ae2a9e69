WITH weighted AS (
    SELECT *, epoch(max(ts) OVER run - min(ts) OVER run) / 60 / count(*) OVER run AS weight
    FROM zoned_samples
    WHERE heart_rate IS NOT NULL
    WINDOW run AS (PARTITION BY athlete_id, activity_id)
)
SELECT athlete_id, date_trunc('week', ts)::DATE AS week_start,
    sum(if(zone = 1, weight, 0)) AS z1_min,
    sum(if(zone = 2, weight, 0)) AS z2_min,
    sum(if(zone = 3, weight, 0)) AS z3_min,
    sum(if(zone = 4, weight, 0)) AS z4_min,
    sum(if(zone = 5, weight, 0)) AS z5_min,
    sum(weight) AS total_min, 'friel_fallback' AS source
FROM weighted
GROUP BY athlete_id, week_start
