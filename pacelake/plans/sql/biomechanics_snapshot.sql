SELECT athlete_id, activity_id, recency, run_date, distance_km, duration_min, avg_pace, avg_cadence_spm,
    avg_vo_mm, avg_vr_pct, avg_gct_ms, avg_step_length_mm, avg_power_w, avg_hr,
    coalesce(z.pct_z1, f.pct_z1) AS pct_z1,
    coalesce(z.pct_z2, f.pct_z2) AS pct_z2,
    coalesce(z.pct_z3, f.pct_z3) AS pct_z3,
    coalesce(z.pct_z4, f.pct_z4) AS pct_z4,
    coalesce(z.pct_z5, f.pct_z5) AS pct_z5,
    if(z.date IS NULL, 'friel_fallback', 'garmin') AS source,
    round(nullif(cadence_last_third_spm, 0) - nullif(cadence_first_third_spm, 0), 1) AS cadence_drift_spm,
    round(nullif(hr_last_third, 0) - nullif(hr_first_third, 0), 1) AS hr_drift_bpm,
    pace_first_third, pace_last_third
FROM run_form_report f
LEFT JOIN silver_hr_zones z USING (athlete_id, activity_id)
