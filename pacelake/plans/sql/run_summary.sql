SELECT athlete_id, activity_id, min(ts) AS run_date, max(distance) AS total_distance_meters,
    avg(heart_rate) AS avg_heart_rate, max(heart_rate) AS max_heart_rate, avg(cadence) AS avg_cadence,
    avg(enhanced_speed) AS avg_speed_m_s, coalesce(round(max(distance)) / 1000, 0) AS total_distance_km,
    if(avg_speed_m_s > 0, printf('%d:%02d', floor(1000 / avg_speed_m_s + 1e-8)::BIGINT // 60,
        floor(1000 / avg_speed_m_s + 1e-8)::BIGINT % 60), '0:00') AS avg_pace_per_km
FROM run_samples
GROUP BY athlete_id, activity_id
