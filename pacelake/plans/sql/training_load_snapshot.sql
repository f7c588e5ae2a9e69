SELECT athlete_id, tss AS tss_today, atl AS atl_fatigue, ctl AS ctl_fitness, tsb AS tsb_form,
    CASE WHEN tsb > 10 THEN 'Fresh / Race-ready' WHEN tsb > 0 THEN 'Neutral / Maintaining'
        WHEN tsb > -10 THEN 'Productive Overreach' WHEN tsb > -25 THEN 'High Fatigue'
        ELSE 'Overtraining Risk' END AS form_label,
    CASE WHEN tsb > 0 THEN 'low' WHEN tsb > -10 THEN 'moderate' WHEN tsb > -25 THEN 'high' ELSE 'critical' END
        AS injury_risk,
    round_even(100 * round(atl * 10) / nullif(round(ctl * 10), 0), 0) / 100 AS acr_ratio,
    CASE WHEN acr_ratio IS NULL THEN 'unknown' WHEN acr_ratio > 1.5 THEN 'red — injury risk elevated'
        WHEN acr_ratio > 1.3 THEN 'amber — monitor closely' ELSE 'green — safe range' END AS acr_status
FROM training_load_daily
WHERE date = DATE '2025-03-14'
