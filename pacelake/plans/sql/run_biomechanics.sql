SELECT athlete_id, activity_id,
    row_number() OVER (PARTITION BY athlete_id ORDER BY min(ts) DESC, activity_id) AS recency,
    min(ts) AS run_date, max(distance) AS total_distance_m, epoch(max(ts) - min(ts)) / 60 AS duration_min,
    avg(enhanced_speed) AS avg_speed_m_s,
    round(avg(cadence * 2), 1) AS avg_cadence_spm, round(stddev(cadence * 2) + 1e-9, 1) AS std_cadence_spm,
    round(min(cadence * 2), 1) AS min_cadence_spm, round(max(cadence * 2), 1) AS max_cadence_spm,
    avg(vertical_oscillation) AS avg_vo_mm, stddev(vertical_oscillation) AS std_vo_mm,
    avg(vertical_ratio) AS avg_vr_pct,
    round(avg(stance_time)) AS avg_gct_ms, round(stddev(stance_time) + 1e-9) AS std_gct_ms,
    round(min(stance_time)) AS min_gct_ms, round(max(stance_time)) AS max_gct_ms,
    round(avg(step_length)) AS avg_step_length_mm, round(stddev(step_length) + 1e-9) AS std_step_length_mm,
    round(avg(power), 1) AS avg_power_w, round(max(power), 1) AS max_power_w,
    round(stddev(power) + 1e-9, 1) AS std_power_w,
    round(avg(heart_rate), 1) AS avg_hr, round(max(heart_rate), 1) AS max_hr,
    round(max(enhanced_altitude) - min(enhanced_altitude), 1) AS elevation_range_m
FROM run_samples
WHERE cadence > 0 AND enhanced_speed > 0.5
GROUP BY athlete_id, activity_id
