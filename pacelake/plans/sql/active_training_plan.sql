WITH plans AS (
    SELECT athlete_id, unnest(list) AS plan, generate_subscripts(list, 1) AS position
    FROM (SELECT *, doc->'$.trainingPlanList[*]' AS list FROM latest_documents WHERE kind = 'plan_list')
)
SELECT athlete_id,
    if(json_type(plan, 'trainingPlanId') = 'VARCHAR', plan->>'trainingPlanId', NULL) AS training_plan_id,
    if(json_type(plan, 'createDate') = 'VARCHAR', plan->>'createDate', NULL) AS create_date,
    count(*) OVER (PARTITION BY athlete_id) AS scheduled_plans
FROM plans
WHERE (plan->>'$.trainingStatus.statusKey') = 'Scheduled'
QUALIFY row_number() OVER (PARTITION BY athlete_id ORDER BY coalesce(create_date, '') DESC, position) = 1
