WITH wanted AS (
    SELECT athlete_id, activity_id,
        unnest(if(type_key = 'running', ['run_archive', 'hr_zones'], ['strength_sets'])) AS item, date
    FROM training_activities
), landed AS (
    SELECT athlete_id, activity_id, 'run_archive' AS item FROM run_samples
    UNION
    SELECT athlete_id, string_split(file_name[:-5], '_')[-1], 'run_archive'
    FROM run_archives
    WHERE file_name GLOB 'run_*.zip'
    UNION
    SELECT athlete_id, activity_id, 'hr_zones'
    FROM (SELECT *, unnest(zones) AS entry FROM zone_reports)
    WHERE entry.zone_number IS NOT NULL
    UNION
    SELECT athlete_id, activity_id, 'strength_sets' FROM strength_logs
)
SELECT * FROM wanted ANTI JOIN landed USING (athlete_id, activity_id, item)
