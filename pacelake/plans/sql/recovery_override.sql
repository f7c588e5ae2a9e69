SELECT athlete_id, data_date, hrv_delta_ms, rhr_delta_bpm, body_battery, soreness,
    coalesce(hrv_delta_ms < -10 OR rhr_delta_bpm > 5 OR body_battery < 40, false) AS physiologist_rest,
    coalesce(hrv_delta_ms < 0 OR body_battery < 40 OR soreness > 5, false) AS planner_rest
FROM readiness_snapshot
FULL JOIN todays_soreness USING (athlete_id)
