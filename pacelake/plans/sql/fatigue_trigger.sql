SELECT athlete_id, activity_id, gct_last_third_ms - gct_first_third_ms AS gct_drift_ms,
    round(cadence_last_third_spm - cadence_first_third_spm, 1) AS cadence_drift_spm,
    CASE WHEN gct_drift_ms < 5 THEN 'stable' WHEN gct_drift_ms <= 15 THEN 'moderate'
        WHEN gct_drift_ms > 15 THEN 'cns_fatigue' END AS gct_state,
    coalesce(gct_drift_ms > 15 OR cadence_drift_spm < -5, false) AS needs_drills
FROM run_fatigue_thirds
