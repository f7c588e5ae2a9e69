SELECT athlete_id, date AS data_date,
    hrv AS hrv_ms, round_even(10 * hrv - avg(10 * hrv) OVER recent, 0) / 10 AS hrv_delta,
    rhr AS rhr_bpm, round_even(10 * rhr - avg(10 * rhr) OVER recent, 0) / 10 AS rhr_delta,
    battery AS body_battery, round_even(10 * battery - avg(10 * battery) OVER recent, 0) / 10 AS battery_delta,
    score AS sleep_score, round_even(10 * score - avg(10 * score) OVER recent, 0) / 10 AS sleep_delta,
    coalesce(soreness, 1) AS soreness,
    CASE WHEN soreness >= 7 THEN 'high' WHEN soreness >= 5 THEN 'moderate' END AS soreness_flag
FROM health_days
LEFT JOIN todays_soreness USING (athlete_id)
WHERE date BETWEEN DATE '2025-02-12' AND DATE '2025-03-14'
WINDOW recent AS (PARTITION BY athlete_id ORDER BY date ROWS 6 PRECEDING)
QUALIFY date = max(date) OVER (PARTITION BY athlete_id)
