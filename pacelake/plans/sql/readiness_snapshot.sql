SELECT athlete_id, date AS data_date,
    if(date = DATE '2025-03-14', 'current', 'latest_available') AS data_freshness,
    hrv AS hrv_ms, round_even(avg(10 * hrv) OVER baseline, 0) / 10 AS hrv_7d_avg_ms,
    round(hrv - hrv_7d_avg_ms, 1) AS hrv_delta_ms, hrv_status,
    rhr AS rhr_bpm, round_even(avg(10 * rhr) OVER baseline, 0) / 10 AS rhr_7d_avg_bpm,
    round(rhr - rhr_7d_avg_bpm, 1) AS rhr_delta_bpm,
    battery AS body_battery, round_even(avg(10 * battery) OVER baseline, 0) / 10 AS body_battery_7d_avg,
    score AS sleep_score, round_even(avg(10 * score) OVER baseline, 0) / 10 AS sleep_score_7d_avg,
    round(score - sleep_score_7d_avg, 1) AS sleep_delta
FROM health_days
WHERE date BETWEEN DATE '2025-03-06' AND DATE '2025-03-14'
WINDOW baseline AS (PARTITION BY athlete_id ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
QUALIFY date = max(date) OVER (PARTITION BY athlete_id)
