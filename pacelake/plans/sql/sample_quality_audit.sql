WITH counts AS (
    SELECT athlete_id, activity_id, count(*) AS sample_count, count(DISTINCT ts) AS instants,
        count(DISTINCT (ts, distance, heart_rate, cadence, enhanced_speed, power, stance_time,
            vertical_oscillation, vertical_ratio, step_length, enhanced_altitude, temperature)) AS distinct_rows,
        count(*) - count(heart_rate) AS missing_hr_rows
    FROM run_samples
    GROUP BY ALL
), steps AS (
    SELECT *, epoch(ts - lag(ts) OVER (PARTITION BY athlete_id, activity_id ORDER BY ts)) AS gap
    FROM (SELECT DISTINCT athlete_id, activity_id, ts FROM run_samples)
), gaps AS (
    SELECT athlete_id, activity_id, max(gap) AS longest_gap_sec, count(*) FILTER (gap > 60) AS long_gaps
    FROM steps
    GROUP BY ALL
)
SELECT athlete_id, activity_id, sample_count, sample_count - distinct_rows AS repeated_rows,
    distinct_rows - instants AS clashing_rows, longest_gap_sec, long_gaps, missing_hr_rows,
    EXISTS (
        SELECT 1
        FROM run_spans other
        WHERE other.athlete_id = run.athlete_id AND other.activity_id <> run.activity_id
            AND other.start_ts <= run.end_ts AND run.start_ts <= other.end_ts
    ) AS overlaps_other_run
FROM run_spans run
JOIN counts USING (athlete_id, activity_id)
JOIN gaps USING (athlete_id, activity_id)
