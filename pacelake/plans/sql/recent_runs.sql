SELECT athlete_id, activity_id,
    row_number() OVER (PARTITION BY athlete_id ORDER BY min(ts) DESC, activity_id) AS recency,
    min(ts) AS run_date, epoch(max(ts) - min(ts)) / 60 AS duration_minutes,
    max(distance) AS total_distance_meters, avg(power) AS avg_power_w, max(power) AS max_power_w,
    avg(heart_rate) AS avg_heart_rate, max(heart_rate) AS max_heart_rate,
    round(1000 * count(*) FILTER (zone = 1) / count(*)) / 10 AS pct_z1,
    round(1000 * count(*) FILTER (zone = 2) / count(*)) / 10 AS pct_z2,
    round(1000 * count(*) FILTER (zone = 3) / count(*)) / 10 AS pct_z3,
    round(1000 * count(*) FILTER (zone = 4) / count(*)) / 10 AS pct_z4,
    round(1000 * count(*) FILTER (zone = 5) / count(*)) / 10 AS pct_z5,
    avg(enhanced_speed) AS avg_speed_m_s, 2 * avg(cadence) AS avg_cadence_spm,
    avg(step_length) AS avg_step_length_mm, avg(vertical_oscillation) AS avg_vertical_oscillation_mm,
    avg(vertical_ratio) AS avg_vertical_ratio_pct, avg(stance_time) AS avg_stance_time_ms,
    avg(temperature) AS avg_temperature_c, avg(enhanced_altitude) AS avg_altitude_m
FROM zoned_samples
GROUP BY athlete_id, activity_id
QUALIFY recency <= 20
