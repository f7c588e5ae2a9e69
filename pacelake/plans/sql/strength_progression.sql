SELECT athlete_id, activity_id, exercise_category, exercise_name, date, row_number() OVER history AS session_no,
    count(*) AS sets, coalesce(sum(reps * weight_kg), 0) AS volume_kg, max(weight_kg) AS max_weight_kg,
    max(max(weight_kg)) OVER (history ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_best_kg,
    coalesce(max_weight_kg > previous_best_kg, false) AS is_record
FROM (SELECT * REPLACE (coalesce(exercise_name, '') AS exercise_name) FROM silver_strength_sets)
WHERE exercise_category IS NOT NULL
GROUP BY athlete_id, activity_id, exercise_category, exercise_name, date
WINDOW history AS (PARTITION BY athlete_id, exercise_category, exercise_name ORDER BY date, activity_id)
