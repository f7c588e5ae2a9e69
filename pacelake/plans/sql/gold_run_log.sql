WITH started AS (
    SELECT athlete_id, activity_id,
        'athlete_id=' || athlete_id || '/silver_run_' || activity_id || '.parquet' AS source_file,
        min(ts) AS run_date, hour(min(ts)) AS start_hour, count(*) AS sample_count,
        avg(enhanced_speed) AS avg_speed_m_s
    FROM run_samples
    GROUP BY athlete_id, activity_id
)
SELECT *,
    (SELECT max(sleep_score) FROM silver_sleep s
        WHERE s.athlete_id = started.athlete_id AND s.date = run_date::DATE) AS sleep_score,
    (SELECT max(hrv_last_night_avg) FROM silver_health h
        WHERE h.athlete_id = started.athlete_id AND h.date = run_date::DATE) AS hrv_last_night_avg
FROM started
