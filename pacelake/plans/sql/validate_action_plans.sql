WITH checked AS (
    SELECT *,
        concat_ws(',',
            if(readiness_analysis IS NULL, 'readiness_analysis', NULL),
            if(is_rest_day IS NULL, 'is_rest_day', NULL),
            if(hydration_target_liters IS NULL, 'hydration_target_liters', NULL),
            if(nutrition_advice IS NULL, 'nutrition_advice', NULL),
            if(NOT is_rest_day AND coalesce(len(workout_blocks), 0) = 0, 'workout_blocks', NULL),
            if(list_bool_or([b.block_type IS NULL FOR b IN workout_blocks]), 'block_type', NULL),
            if(list_bool_or([b.duration IS NULL FOR b IN workout_blocks]), 'duration', NULL),
            if(list_bool_or([b.instructions IS NULL FOR b IN workout_blocks]), 'instructions', NULL),
            if(list_bool_or([b.target_hr_zone NOT BETWEEN 1 AND 5 FOR b IN workout_blocks]),
                'target_hr_zone', NULL)) AS violations
    FROM action_plans
)
SELECT DISTINCT plan_id, athlete_id, plan_date, violations = '' AS valid, violations,
    coalesce(len(workout_blocks), 0) AS block_count
FROM checked
