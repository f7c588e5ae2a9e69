SELECT athlete_id, task_no, date, name, duration_min, duration_min > 60 AS needs_carbs, acr_ratio,
    coalesce(acr_ratio > 1.5, false) AS recovery_priority
FROM plan_workouts
LEFT JOIN training_load_snapshot USING (athlete_id)
WHERE date >= DATE '2025-03-14'
