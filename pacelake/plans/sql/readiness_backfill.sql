WITH baselines AS (
    SELECT d.*, b.date AS base_date, b.hrv AS base_hrv, b.rhr AS base_rhr
    FROM health_days d
    LEFT JOIN health_days b ON b.athlete_id = d.athlete_id AND b.date BETWEEN d.date - 8 AND d.date - 1
    QUALIFY row_number() OVER (PARTITION BY d.athlete_id, d.date ORDER BY b.date DESC) <= 7
)
SELECT athlete_id, date, hrv AS hrv_ms, rhr AS rhr_bpm, battery AS body_battery,
    count(base_date) AS baseline_days,
    round(hrv - round_even(avg(10 * base_hrv), 0) / 10, 1) AS hrv_delta_ms,
    round(rhr - round_even(avg(10 * base_rhr), 0) / 10, 1) AS rhr_delta_bpm,
    coalesce(hrv_delta_ms < -10 OR rhr_delta_bpm > 5 OR battery < 40, false) AS needs_rest
FROM baselines
GROUP BY athlete_id, date, hrv, rhr, battery
