-- By brute force: every sample is matched with every later sample of its run.
WITH points AS (
    SELECT athlete_id, activity_id, ts, floor(distance + 0.5) AS metres FROM run_samples
), goals AS (
    SELECT athlete_id, activity_id, ts AS start_ts, unnest(['5k', '10k', 'half_marathon', 'marathon']) AS distance,
        metres + unnest([5000, 10000, 21097.5, 42195]) AS goal
    FROM points
), stretches AS (
    SELECT athlete_id, distance, epoch(min(ts) - start_ts) AS seconds, activity_id, start_ts
    FROM goals
    JOIN points USING (athlete_id, activity_id)
    WHERE ts > start_ts AND metres >= goal
    GROUP BY athlete_id, distance, activity_id, start_ts
)
SELECT *
FROM stretches
QUALIFY row_number() OVER (PARTITION BY athlete_id, distance ORDER BY seconds, start_ts, activity_id) = 1
