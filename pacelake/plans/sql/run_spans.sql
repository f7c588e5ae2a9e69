-- When each run started and ended, and how far it went.
SELECT athlete_id, activity_id, min(ts) AS start_ts, max(ts) AS end_ts, min(ts)::DATE AS date,
    epoch(max(ts) - min(ts)) / 60 AS minutes, max(distance) AS metres
FROM run_samples
GROUP BY ALL
