SELECT athlete_id, task_no, date,
    if(json_type(w, 'workoutName') = 'VARCHAR', w->>'workoutName', NULL) AS name,
    if(json_type(w, 'workoutDescription') = 'VARCHAR', w->>'workoutDescription', NULL) AS description,
    round_even(seconds / 60, 0)::BIGINT AS duration_min,
    if(json_type(w, 'trainingEffectLabel') = 'VARCHAR', w->>'trainingEffectLabel', NULL) AS type,
    if(json_type(w, '$.sportType.sportTypeKey') = 'VARCHAR', w->>'$.sportType.sportTypeKey', NULL) AS sport,
    if(json_type(w, 'adaptiveCoachingWorkoutStatus') = 'VARCHAR', w->>'adaptiveCoachingWorkoutStatus', NULL)
        AS status,
    if(json_type(w, 'priorityType') = 'VARCHAR', w->>'priorityType', NULL) AS priority,
    if(json_type(doc, 'name') = 'VARCHAR', doc->>'name', NULL) AS plan_name,
    if(json_type(doc, 'endDate') = 'VARCHAR', left(doc->>'endDate', 10), '') AS plan_end_date,
    date IN (DATE '2025-03-14', DATE '2025-03-15') AS today_or_tomorrow
FROM plan_tasks
SEMI JOIN (SELECT * FROM latest_documents WHERE kind = 'training_plan') USING (athlete_id, doc_date)
WHERE NOT is_rest
