WITH runs AS (
    SELECT athlete_id, activity_id, min(ts)::DATE AS run_date, avg(heart_rate) AS avg_hr, max(cuts[2]) AS easy_below
    FROM zoned_samples
    GROUP BY ALL
)
SELECT r.athlete_id, activity_id, run_date, avg_hr, date AS data_date, hrv_delta_ms, body_battery, needs_rest,
    coalesce(needs_rest AND avg_hr >= easy_below, false) AS against_advice
FROM runs r
LEFT JOIN readiness_backfill b ON b.athlete_id = r.athlete_id AND date BETWEEN run_date - 8 AND run_date
QUALIFY row_number() OVER (PARTITION BY r.athlete_id, activity_id ORDER BY date DESC) = 1
