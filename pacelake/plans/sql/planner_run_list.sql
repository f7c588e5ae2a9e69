SELECT athlete_id, activity_id,
    row_number() OVER (PARTITION BY athlete_id ORDER BY min(ts) DESC, activity_id) AS recency,
    min(ts)::DATE AS run_date, epoch(max(ts) - min(ts)) / 60 AS duration_minutes,
    coalesce(max(distance) / 1000, 0) AS total_distance_km,
    if(avg(enhanced_speed) > 0, avg_pace_per_km || ' min/km', 'N/A') AS avg_pace,
    coalesce(avg(power), 0) AS avg_power_w, coalesce(max(power), 0) AS max_power_w,
    coalesce(avg(heart_rate), 0) AS avg_heart_rate, coalesce(max(heart_rate), 0) AS max_heart_rate,
    round(1000 * count(*) FILTER (heart_rate < 125) / count(*)) / 10 AS pct_z1,
    round(1000 * count(*) FILTER (heart_rate >= 125 AND heart_rate < 145) / count(*)) / 10 AS pct_z2,
    round(1000 * count(*) FILTER (heart_rate >= 145 AND heart_rate < 160) / count(*)) / 10 AS pct_z3,
    round(1000 * count(*) FILTER (heart_rate >= 160 AND heart_rate < 175) / count(*)) / 10 AS pct_z4,
    round(1000 * count(*) FILTER (heart_rate >= 175) / count(*)) / 10 AS pct_z5,
    coalesce(2 * avg(cadence), 0) AS avg_cadence_spm, coalesce(avg(step_length), 0) AS avg_step_length_mm,
    coalesce(avg(vertical_oscillation), 0) AS avg_vertical_oscillation_mm,
    coalesce(avg(vertical_ratio), 0) AS avg_vertical_ratio_pct,
    coalesce(avg(stance_time), 0) AS avg_stance_time_ms, coalesce(avg(temperature), 0) AS avg_temperature_c
FROM run_samples
JOIN run_summary USING (athlete_id, activity_id)
GROUP BY athlete_id, activity_id, avg_pace_per_km
QUALIFY recency <= 4
