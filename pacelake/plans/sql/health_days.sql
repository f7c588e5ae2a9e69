-- The recovery figures of every health day, with that date's sleep score.
SELECT athlete_id, doc_date AS date, hrv_last_night_avg AS hrv, hrv_status, resting_heart_rate AS rhr,
    body_battery_end AS battery, sleep_score AS score
FROM silver_health
LEFT JOIN silver_sleep USING (athlete_id, doc_date)
