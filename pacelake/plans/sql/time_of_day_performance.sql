WITH by_hour AS (
    SELECT athlete_id, hour(run_date) AS start_hour, count(*) AS run_count,
        coalesce(sum(total_distance_meters), 0) / 1000 AS total_km,
        avg(avg_speed_m_s) AS avg_speed_m_s, avg(avg_heart_rate) AS avg_hr
    FROM run_summary
    GROUP BY ALL
)
SELECT by_hour.*, if(avg_speed_m_s > 0, 1000 / avg_speed_m_s, NULL) AS avg_pace_sec_km,
    avg_speed_m_s / nullif(usual, 0) AS relative_speed
FROM by_hour
JOIN (SELECT athlete_id, avg(avg_speed_m_s) AS usual FROM run_summary GROUP BY ALL) USING (athlete_id)
