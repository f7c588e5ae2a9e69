SELECT athlete_id, doc_date AS date, round(h.intake_ml) AS intake_ml, round(h.goal_ml) AS goal_ml, sweat_loss_ml,
    coalesce(sweat_loss_ml > 0, false) AS is_sweat_day,
    round(1000 * h.intake_ml / nullif(h.goal_ml, 0)) / 10 AS pct_of_goal,
    CASE WHEN pct_of_goal >= 80 THEN 'green' WHEN pct_of_goal >= 50 THEN 'orange' ELSE 'red' END AS status,
    doc_date = max(doc_date) OVER (PARTITION BY athlete_id) AS is_latest
FROM silver_hydration h
WHERE h.intake_ml IS NOT NULL AND doc_date BETWEEN DATE '2025-02-12' AND DATE '2025-03-14'
