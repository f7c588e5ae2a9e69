-- The dated tasks of all current training plans, rest days included.
WITH tasks AS (
    SELECT athlete_id, doc_date, doc, unnest(list) AS task, generate_subscripts(list, 1) AS task_no
    FROM (SELECT *, doc->'$.taskList[*]' AS list FROM current_documents WHERE kind = 'training_plan')
)
SELECT *,
    coalesce(TRY_CAST(regexp_extract(task->>'calendarDate', '^\d{4}-\d\d-\d\d$') AS DATE),
        TRY_CAST(regexp_extract(w->>'scheduledDate', '^\d{4}-\d\d-\d\d') AS DATE)) AS date,
    coalesce((w->'restDay')::TEXT = 'true', false) AS is_rest,
    coalesce(TRY_CAST((w->'estimatedDurationInSecs')::TEXT AS DOUBLE), 0) AS seconds
FROM (SELECT *, task->'taskWorkout' AS w FROM tasks)
WHERE date IS NOT NULL
