SELECT athlete_id, activity_id, count(*) AS sample_count, min(ts) AS run_date,
    epoch(max(ts) - min(ts)) / 60 AS duration_minutes, max(distance) AS total_distance_meters,
    avg(heart_rate) AS avg_heart_rate, max(heart_rate) AS max_heart_rate, avg(enhanced_speed) AS avg_speed_m_s,
    max(synced_at) AS last_synced_at
FROM run_samples
GROUP BY ALL
