SELECT *
FROM (
    SELECT DISTINCT archive_id, athlete_id, string_split(file_name[:-5], '_')[-1] AS activity_id, fetched_at
    FROM run_archives
    WHERE starts_with(file_name, 'run_') AND ends_with(file_name, '.zip')
)
ANTI JOIN run_samples USING (athlete_id, activity_id)
