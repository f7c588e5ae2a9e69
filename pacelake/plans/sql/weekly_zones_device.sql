SELECT athlete_id, date_trunc('week', start_ts)::DATE AS week_start,
    sum(minutes * pct_z1 / 100) AS z1_min,
    sum(minutes * pct_z2 / 100) AS z2_min,
    sum(minutes * pct_z3 / 100) AS z3_min,
    sum(minutes * pct_z4 / 100) AS z4_min,
    sum(minutes * pct_z5 / 100) AS z5_min,
    z1_min + z2_min + z3_min + z4_min + z5_min AS total_min, 'garmin' AS source
FROM run_spans
JOIN silver_hr_zones USING (athlete_id, activity_id)
GROUP BY athlete_id, week_start
