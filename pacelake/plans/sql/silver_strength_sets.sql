WITH logs AS (
    SELECT *
    FROM strength_logs
    QUALIFY row_number() OVER (PARTITION BY athlete_id, activity_id ORDER BY fetched_at, log_id) = 1
), logged_sets AS (
    SELECT athlete_id, activity_id, activity_date,
        unnest(exercise_sets) AS s, generate_subscripts(exercise_sets, 1) AS set_no
    FROM logs
), listed AS (
    SELECT *, unnest(s.exercises) AS exercise, generate_subscripts(s.exercises, 1) AS position
    FROM logged_sets
    WHERE s.set_type = 'ACTIVE'
), first_mentions AS (
    SELECT *
    FROM listed
    WHERE exercise IS NOT NULL
    QUALIFY position = min(position) OVER (
        PARTITION BY athlete_id, activity_id, set_no, exercise.category, exercise.name)
)
SELECT athlete_id, activity_id, set_no,
    row_number() OVER (PARTITION BY athlete_id, activity_id, set_no ORDER BY position) AS exercise_no,
    activity_date AS date,
    TRY_CAST(regexp_extract(s.start_time, '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?$') AS TIMESTAMP)
        AS set_start_time,
    exercise.category AS exercise_category, exercise.name AS exercise_name,
    s.repetition_count AS reps, s.weight AS weight_kg, s.duration AS duration_sec
FROM first_mentions
