SELECT athlete_id, week_start, total_min,
    100 * z1_min / nullif(total_min, 0) AS pct_z1,
    100 * z2_min / nullif(total_min, 0) AS pct_z2,
    100 * z3_min / nullif(total_min, 0) AS pct_z3,
    100 * z4_min / nullif(total_min, 0) AS pct_z4,
    100 * z5_min / nullif(total_min, 0) AS pct_z5,
    pct_z1 + pct_z2 AS easy_pct, pct_z4 + pct_z5 AS hard_pct,
    CASE WHEN round(easy_pct, 6) >= 75 THEN 'green' WHEN round(easy_pct, 6) >= 60 THEN 'orange'
        WHEN total_min <> 0 THEN 'red' END AS balance_status,
    week_start = max(week_start) OVER (PARTITION BY athlete_id) AS is_latest
FROM weekly_intensity
