SELECT athlete_id, date_trunc('week', ts)::DATE AS week_start, count(*) AS sample_count, min(ts) AS first_ts,
    max(ts) AS last_ts, max(heart_rate) AS max_heart_rate, avg(heart_rate) AS avg_heart_rate,
    avg(enhanced_speed) AS avg_speed_m_s, avg(power) AS avg_power_w
FROM run_samples
GROUP BY ALL
