SELECT athlete_id, data_date, hrv_ms, hrv_delta, soreness, tsb_form, form_label, easy_pct, balance_status,
    pace_delta_sec_km, pct_of_goal, latest_kg, days_to_race, last_run_date, coalesce(red, 0) AS red_shoes
FROM race_goal_status
LEFT JOIN readiness_sidebar USING (athlete_id)
LEFT JOIN training_load_snapshot USING (athlete_id)
LEFT JOIN (SELECT * FROM intensity_balance WHERE is_latest) USING (athlete_id)
LEFT JOIN efficiency_change USING (athlete_id)
LEFT JOIN (SELECT * FROM hydration_trend WHERE is_latest) USING (athlete_id)
LEFT JOIN weight_snapshot USING (athlete_id)
LEFT JOIN (SELECT athlete_id, max(start_ts) AS last_run_date FROM run_spans GROUP BY ALL) USING (athlete_id)
LEFT JOIN (SELECT athlete_id, count(*) AS red FROM shoe_wear WHERE color = 'red' GROUP BY ALL) USING (athlete_id)
