-- Every run scored twice: within the last 42 days (`recent`), and within the whole history.
WITH efforts AS (
    SELECT recent, athlete_id, activity_id, min(ts)::DATE AS run_date, epoch(max(ts) - min(ts)) AS duration_sec,
        avg(heart_rate) AS avg_hr, avg(power) AS avg_power_w, quantile_cont(power, 0.95) AS ftp_proxy_w,
        round(duration_sec * avg_hr * avg_hr + 1e-7) AS hr_tss_numerator
    FROM (SELECT *, unnest([true, false]) AS recent FROM run_samples)
    WHERE heart_rate IS NOT NULL AND ts::DATE <= DATE '2025-03-14' AND (NOT recent OR ts >= DATE '2025-01-31')
    GROUP BY recent, athlete_id, activity_id
)
SELECT efforts.*,
    if(lthr > 0, round_even(10 * if(avg_power_w > 0 AND ftp_proxy_w > 0,
        duration_sec * (avg_power_w / ftp_proxy_w) ^ 2, hr_tss_numerator / lthr ^ 2) / 36, 0) / 10, NULL) AS tss
FROM efforts
LEFT JOIN athletes USING (athlete_id)
