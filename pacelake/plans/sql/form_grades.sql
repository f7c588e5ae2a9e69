WITH figures AS (
    SELECT *, avg_cadence_spm AS spm, round(avg_vo_mm, 6) AS vo, round(avg_vr_pct, 6) AS vr, avg_gct_ms AS gct,
        round(hr_last_third - hr_first_third, 6) AS drift
    FROM run_biomechanics
    JOIN run_fatigue_thirds USING (athlete_id, activity_id)
)
SELECT athlete_id, activity_id,
    1 + (spm >= 160)::INT + (spm >= 166)::INT + (spm >= 170)::INT + (spm > 180)::BIGINT AS cadence_band,
    1 + (vo >= 60)::INT + (vo >= 70)::INT + (vo >= 80)::INT + (vo > 90)::BIGINT AS vo_band,
    1 + (vr >= 7)::INT + (vr >= 8)::INT + (vr >= 9)::INT + (vr > 10)::BIGINT AS vr_band,
    1 + (gct >= 230)::INT + (gct >= 260)::INT + (gct > 280)::BIGINT AS gct_band,
    1 + (drift >= 5)::INT + (drift >= 10)::INT + (drift > 15)::BIGINT AS hr_drift_band,
    coalesce(std_gct_ms > 20, false) AS gct_inconsistent,
    coalesce(cadence_last_third_spm < cadence_first_third_spm, false) AS cadence_dropping
FROM figures
