-- The columns of the coaching context other than its JSON text.
SELECT athlete_id, data_date, data_freshness, hrv_delta_ms, rhr_delta_bpm, body_battery,
    soreness AS soreness_today,
    CASE WHEN soreness >= 7 THEN 'high — cancel high-intensity sessions'
        WHEN soreness >= 5 THEN 'moderate — monitor load' END AS soreness_flag,
    nullif(lthr, 0) AS lthr_bpm, days_to_race,
    (SELECT count(*) FROM shoe_wear s WHERE s.athlete_id = a.athlete_id AND status = 'replace soon')
        AS shoes_to_replace,
    latest_kg, delta_kg_over_period,
    (SELECT count(*) FROM plan_workouts w WHERE w.athlete_id = a.athlete_id AND today_or_tomorrow)
        AS next_workouts,
    predicted_seconds
FROM athletes a
JOIN race_goal_status USING (athlete_id)
LEFT JOIN readiness_snapshot USING (athlete_id)
LEFT JOIN todays_soreness USING (athlete_id)
LEFT JOIN weight_snapshot USING (athlete_id)
