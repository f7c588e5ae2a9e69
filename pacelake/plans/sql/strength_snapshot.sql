WITH sessions AS (
    SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY date DESC, activity_id) AS recency
    FROM silver_strength_sessions
    WHERE date BETWEEN DATE '2025-02-28' AND DATE '2025-03-14'
), exercises AS (
    SELECT athlete_id, activity_id, exercise_category, exercise_name, count(*) AS exercise_sets,
        nullif(sum(reps), 0)::BIGINT AS exercise_reps, max(weight_kg) AS max_weight_kg,
        row_number() OVER (
            PARTITION BY athlete_id, activity_id
            ORDER BY count(*) DESC, exercise_category, exercise_name NULLS FIRST) AS position
    FROM silver_strength_sets
    WHERE date BETWEEN DATE '2025-02-28' AND DATE '2025-03-14' AND exercise_category IS NOT NULL
    GROUP BY athlete_id, activity_id, exercise_category, exercise_name
)
SELECT athlete_id, activity_id, coalesce(position, 0) AS exercise_no, recency, date, name, duration_min,
    active_min, calories, avg_hr, max_hr, total_sets, total_reps, training_load, body_battery_drain, aerobic_te,
    training_effect_label, exercise_category, exercise_name, exercise_sets, exercise_reps, max_weight_kg
FROM sessions
LEFT JOIN exercises USING (athlete_id, activity_id)
