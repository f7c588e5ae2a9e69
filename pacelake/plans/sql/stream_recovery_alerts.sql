SELECT athlete_id, date, hrv_delta_ms, rhr_delta_bpm, body_battery,
    concat_ws(',', if(hrv_delta_ms < -10, 'hrv', NULL), if(rhr_delta_bpm > 5, 'rhr', NULL),
        if(body_battery < 40, 'battery', NULL)) AS reasons
FROM readiness_backfill
WHERE needs_rest
