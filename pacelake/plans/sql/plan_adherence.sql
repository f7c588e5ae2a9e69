WITH governing AS (
    SELECT *, (w->>'$.sportType.sportTypeKey') = 'running' AND NOT is_rest AS is_run
    FROM plan_tasks
    WHERE date <= DATE '2025-03-14'
    QUALIFY doc_date = max(doc_date) OVER (PARTITION BY athlete_id, date)
), planned AS (
    SELECT athlete_id, date, doc_date AS plan_date, count(*) FILTER (is_run) AS planned_runs,
        sum(if(is_run, seconds, 0)) / 60 AS planned_min
    FROM governing
    GROUP BY ALL
), compared AS (
    SELECT planned.*, count(activity_id) AS actual_runs, coalesce(sum(minutes), 0) AS actual_min
    FROM planned
    LEFT JOIN run_spans USING (athlete_id, date)
    GROUP BY ALL
)
SELECT *,
    if(planned_runs > 0, if(actual_runs > 0, 'done', 'missed'), if(actual_runs > 0, 'extra', 'rested')) AS outcome
FROM compared
