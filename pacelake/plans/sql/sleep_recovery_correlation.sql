WITH pairs AS (
    SELECT athlete_id, sleep_score,
        unnest(['hrv_last_night_avg', 'resting_heart_rate', 'body_battery_end', 'avg_stress_level']) AS metric,
        unnest([hrv_last_night_avg, resting_heart_rate, body_battery_end, avg_stress_level]) AS value
    FROM silver_sleep
    JOIN silver_health USING (athlete_id, doc_date)
)
SELECT athlete_id, metric, count(*) AS day_count, avg(sleep_score) AS avg_sleep_score, avg(value) AS avg_value,
    if(count(*) >= 3 AND count(DISTINCT sleep_score) > 1 AND count(DISTINCT value) > 1,
        round(corr(sleep_score, value), 9), NULL) AS correlation
FROM pairs
WHERE sleep_score IS NOT NULL AND value >= 0
GROUP BY ALL
