-- The first listing of each run and strength session up to the reporting day.
SELECT *
FROM dated_entries
WHERE type_key IN ('running', 'strength_training') AND date <= DATE '2025-03-14'
QUALIFY row_number() OVER (PARTITION BY athlete_id, activity_id ORDER BY fetched_at, entry_id) = 1
