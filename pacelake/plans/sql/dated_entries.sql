-- The activity entries that have an id and a start date.
SELECT *, TRY_CAST(regexp_extract(start_time_local, '^\d{4}-\d\d-\d\d') AS DATE) AS date
FROM activity_list
WHERE activity_id IS NOT NULL AND date IS NOT NULL
