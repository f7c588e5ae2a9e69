SELECT athlete_id, count(*) AS sample_count, regr_slope(heart_rate, enhanced_speed) AS slope,
    regr_intercept(heart_rate, enhanced_speed) AS intercept, corr(heart_rate, enhanced_speed) ^ 2 AS r_squared,
    if(lthr > 0 AND slope > 0, (lthr - intercept) / slope, NULL) AS threshold_speed_m_s
FROM run_samples
LEFT JOIN athletes USING (athlete_id)
WHERE enhanced_speed > 0.5 AND heart_rate IS NOT NULL
GROUP BY athlete_id, lthr
HAVING count(DISTINCT enhanced_speed) > 1 AND count(DISTINCT heart_rate) > 1
