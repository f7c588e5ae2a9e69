WITH running AS (
    SELECT athlete_id, date_trunc('week', date)::DATE AS week_start, count(*) AS runs,
        coalesce(sum(metres), 0) / 1000 AS km, sum(minutes) AS minutes
    FROM run_spans
    GROUP BY ALL
), lifting AS (
    SELECT athlete_id, date_trunc('week', date)::DATE AS week_start, count(*) AS sessions,
        sum(duration_min) AS session_minutes
    FROM silver_strength_sessions
    GROUP BY ALL
)
SELECT athlete_id, week_start, coalesce(runs, 0) AS run_count, coalesce(km, 0) AS run_km,
    coalesce(minutes, 0) AS run_min, coalesce(sessions, 0) AS strength_count,
    coalesce(session_minutes, 0) AS strength_min, coalesce(km_before, 0) AS previous_km,
    run_km / nullif(previous_km, 0) AS km_ratio
FROM running
FULL JOIN lifting USING (athlete_id, week_start)
LEFT JOIN (SELECT athlete_id, week_start + 7 AS week_start, km AS km_before FROM running)
    USING (athlete_id, week_start)
