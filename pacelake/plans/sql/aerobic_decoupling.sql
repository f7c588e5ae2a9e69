WITH timed AS (
    SELECT athlete_id, activity_id, ts, heart_rate AS pulse, enhanced_speed AS speed,
        epoch_us(ts - min(ts) OVER (PARTITION BY athlete_id, activity_id)) / 3.6e9 AS hours
    FROM run_samples
    WHERE cadence > 0 AND enhanced_speed > 0.5 AND heart_rate IS NOT NULL
)
SELECT athlete_id, activity_id, min(ts) AS run_date, count(*) AS sample_count, avg(pulse) AS avg_hr,
    round(CASE
        WHEN min(ts) = max(ts) THEN NULL
        WHEN min(speed) = max(speed) THEN regr_slope(pulse, hours)
        WHEN corr(speed, hours) ^ 2 <= 0.999999 THEN
            (var_pop(speed) * covar_pop(hours, pulse) - covar_pop(speed, hours) * covar_pop(speed, pulse))
            / (var_pop(speed) * var_pop(hours) - covar_pop(speed, hours) ^ 2)
    END, 6) AS drift_bpm_per_hour
FROM timed
GROUP BY athlete_id, activity_id
