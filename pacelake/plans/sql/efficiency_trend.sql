WITH easy_runs AS (
    SELECT athlete_id, date_trunc('week', min(ts))::DATE AS week_start, avg(enhanced_speed) AS speed,
        avg(heart_rate) AS hr, max(distance) AS metres
    FROM zoned_samples
    WHERE enhanced_speed > 0.5 AND heart_rate IS NOT NULL
    GROUP BY athlete_id, activity_id
    HAVING hr < max(cuts[2])
)
SELECT athlete_id, week_start, 1000 / avg(speed) AS avg_pace_sec_km, avg(hr) AS avg_hr, count(*) AS run_count,
    sum(metres) / 1000 AS total_km
FROM easy_runs
GROUP BY athlete_id, week_start
QUALIFY row_number() OVER (PARTITION BY athlete_id ORDER BY week_start DESC) <= 16
