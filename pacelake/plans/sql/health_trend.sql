SELECT athlete_id, doc_date AS date, resting_heart_rate, hrv_last_night_avg, hrv_status, body_battery_end,
    avg_stress_level, vo2_max, sleep_score, sleep_score_qualifier,
    round(sleep_time_seconds / 36) / 100 AS sleep_hours,
    CASE upper(hrv_status) WHEN 'BALANCED' THEN 'green' WHEN 'UNBALANCED' THEN 'orange' WHEN 'LOW' THEN 'red'
        WHEN 'POOR' THEN 'red' ELSE 'gray' END AS hrv_color,
    if(upper(trim(sleep_score_qualifier, ' ')) IN ('EXCELLENT', 'GOOD', 'FAIR_PLUS', 'FAIR', 'FAIR_MINUS', 'POOR'),
        upper(trim(sleep_score_qualifier, ' ')), 'OTHER') AS sleep_band
FROM silver_health
LEFT JOIN silver_sleep USING (athlete_id, doc_date)
WHERE doc_date BETWEEN DATE '2025-02-12' AND DATE '2025-03-14'
