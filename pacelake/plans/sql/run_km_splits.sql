WITH progressing AS (
    SELECT *, max(distance) OVER run AS progress, epoch(ts - min(ts) OVER run) AS elapsed
    FROM run_samples
    WHERE distance >= 0
    WINDOW run AS (PARTITION BY athlete_id, activity_id ORDER BY ts)
), steps AS (
    SELECT *, lag(progress) OVER run AS progress_before, lag(elapsed) OVER run AS elapsed_before
    FROM (SELECT DISTINCT athlete_id, activity_id, elapsed, progress FROM progressing)
    WINDOW run AS (PARTITION BY athlete_id, activity_id ORDER BY elapsed)
), kilometres AS (
    SELECT athlete_id, activity_id, km_no,
        greatest(1000 * (km_no - 1), lowest) AS start_m, least(1000 * km_no, highest) AS end_m
    FROM (
        SELECT athlete_id, activity_id, min(progress) AS lowest, max(progress) AS highest,
            unnest(generate_series(1, ceil(max(progress) / 1000)::BIGINT)) AS km_no
        FROM steps
        GROUP BY athlete_id, activity_id
    )
    WHERE end_m > start_m
), timed AS (
    SELECT athlete_id, activity_id, km_no, start_m, end_m, sum(side * coalesce(
        elapsed_before + (mark - progress_before) / (progress - progress_before) * (elapsed - elapsed_before), 0
    )) AS seconds
    FROM (SELECT *, unnest([start_m, end_m]) AS mark, unnest([-1, 1]) AS side FROM kilometres)
    JOIN steps USING (athlete_id, activity_id)
    WHERE mark > coalesce(progress_before, -1) AND mark <= progress
    GROUP BY ALL
)
SELECT t.athlete_id, t.activity_id, km_no, end_m - start_m AS distance_m, seconds,
    1000 * seconds / (end_m - start_m) AS pace_sec_km, count(progress) AS sample_count,
    avg(heart_rate) AS avg_hr, 2 * avg(cadence) AS avg_cadence_spm
FROM timed t
LEFT JOIN progressing p
    ON p.athlete_id = t.athlete_id AND p.activity_id = t.activity_id AND progress > start_m AND progress <= end_m
GROUP BY ALL
