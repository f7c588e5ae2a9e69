WITH everyone AS (
    SELECT athlete_id, nullif(trunc(max(heart_rate))::BIGINT, 0) AS peak, max(lthr) FILTER (lthr > 0) AS lthr_bpm
    FROM run_samples
    FULL JOIN athletes USING (athlete_id)
    GROUP BY athlete_id
)
SELECT athlete_id, peak AS max_hr_observed_bpm, round(peak * 0.8)::BIGINT AS aerobic_ceiling_80pct_bpm, lthr_bpm,
    '< ' || cuts[1] || ' bpm' AS z1_recovery,
    cuts[1] || '–' || (cuts[2] - 1) || ' bpm' AS z2_aerobic_base,
    cuts[2] || '–' || (cuts[3] - 1) || ' bpm' AS z3_tempo,
    cuts[3] || '–' || (cuts[4] - 1) || ' bpm' AS z4_threshold,
    '>= ' || cuts[4] || ' bpm' AS z5_vo2max
FROM (SELECT *, [round_even(lthr_bpm * pct / 100, 0)::BIGINT FOR pct IN [85, 90, 95, 100]] AS cuts FROM everyone)
