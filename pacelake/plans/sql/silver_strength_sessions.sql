WITH sessions AS (
    SELECT *,
        nullif(list_sum([hr_time_in_zone_1, hr_time_in_zone_2, hr_time_in_zone_3, hr_time_in_zone_4,
            hr_time_in_zone_5]), 0) AS zone_time
    FROM dated_entries
    WHERE type_key = 'strength_training'
    QUALIFY row_number() OVER (PARTITION BY athlete_id, activity_id ORDER BY fetched_at, entry_id) = 1
)
SELECT athlete_id, activity_id, date, activity_name AS name,
    round_even(coalesce(duration, 0) / 6, 0) / 10 AS duration_min,
    round_even(coalesce(moving_duration, 0) / 6, 0) / 10 AS active_min,
    calories, average_hr AS avg_hr, max_hr, total_sets, active_sets, total_reps,
    activity_training_load AS training_load, difference_body_battery AS body_battery_drain,
    aerobic_training_effect AS aerobic_te, anaerobic_training_effect AS anaerobic_te, training_effect_label,
    round_even(1000 * coalesce(hr_time_in_zone_1, 0) / zone_time, 0) / 10 AS pct_z1,
    round_even(1000 * coalesce(hr_time_in_zone_2, 0) / zone_time, 0) / 10 AS pct_z2,
    round_even(1000 * coalesce(hr_time_in_zone_3, 0) / zone_time, 0) / 10 AS pct_z3,
    round_even(1000 * coalesce(hr_time_in_zone_4, 0) / zone_time, 0) / 10 AS pct_z4,
    round_even(1000 * coalesce(hr_time_in_zone_5, 0) / zone_time, 0) / 10 AS pct_z5
FROM sessions
