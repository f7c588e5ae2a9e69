WITH checked AS (
    SELECT *,
        concat_ws(',',
            if(age IS NULL, 'age', NULL),
            if(weight_kg IS NULL, 'weight_kg', NULL),
            if(current_shoes IS NULL, 'current_shoes', NULL),
            if(list_bool_or([s.name IS NULL FOR s IN shoes]), 'shoe_name', NULL),
            if(list_bool_or([s.start_date IS NULL FOR s IN shoes]), 'shoe_start_date', NULL)) AS violations
    FROM athletes
)
SELECT athlete_id, violations = '' AS valid, violations,
    coalesce(primary_goal, 'Improve Half Marathon time') AS primary_goal,
    count(shoe_no) AS shoe_count, coalesce(sum(max_km), 0)::BIGINT AS total_max_km
FROM checked
LEFT JOIN profile_shoes USING (athlete_id)
GROUP BY ALL
