SELECT athlete_id, doc_date AS readiness_date, sleep_time_seconds, deep_sleep_seconds, rem_sleep_seconds,
    round(nullif(sleep_time_seconds, 0) / 36) / 100 AS sleep_time_hours, sleep_score, sleep_score_qualifier,
    avg_heart_rate, avg_stress, hrv_last_night_avg, hrv_status, body_battery_end, vo2_max,
    soreness, mood, soreness_location
FROM silver_sleep s
LEFT JOIN silver_health USING (athlete_id, doc_date)
LEFT JOIN (SELECT *, entry_date AS doc_date FROM deciding_checkins) USING (athlete_id, doc_date)
WHERE s.date IS NOT NULL
