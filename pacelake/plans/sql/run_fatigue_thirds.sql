WITH numbered AS (
    SELECT *, count(*) OVER (PARTITION BY athlete_id, activity_id) AS n,
        row_number() OVER (
            PARTITION BY athlete_id, activity_id
            ORDER BY ts, distance NULLS FIRST, heart_rate NULLS FIRST, cadence, enhanced_speed, power NULLS FIRST,
                stance_time NULLS FIRST, vertical_oscillation NULLS FIRST, vertical_ratio NULLS FIRST,
                step_length NULLS FIRST, enhanced_altitude NULLS FIRST, temperature NULLS FIRST) AS i
    FROM run_samples
    WHERE cadence > 0 AND enhanced_speed > 0.5
), thirds AS (
    SELECT athlete_id, activity_id, count(*) AS moving_samples,
        avg(enhanced_speed) FILTER (i <= n / 3) AS speed_first_third_m_s,
        avg(enhanced_speed) FILTER (i > 2 * n / 3) AS speed_last_third_m_s,
        round(avg(heart_rate) FILTER (i <= n / 3), 1) AS hr_first_third,
        round(avg(heart_rate) FILTER (i > 2 * n / 3), 1) AS hr_last_third,
        round(avg(cadence * 2) FILTER (i <= n / 3), 1) AS cadence_first_third_spm,
        round(avg(cadence * 2) FILTER (i > 2 * n / 3), 1) AS cadence_last_third_spm,
        round(avg(stance_time) FILTER (i <= n / 3)) AS gct_first_third_ms,
        round(avg(stance_time) FILTER (i > 2 * n / 3)) AS gct_last_third_ms,
        floor(1000 / speed_first_third_m_s + 1e-8)::BIGINT AS first_pace,
        floor(1000 / speed_last_third_m_s + 1e-8)::BIGINT AS last_pace
    FROM numbered
    GROUP BY athlete_id, activity_id
)
SELECT * EXCLUDE (first_pace, last_pace),
    coalesce(printf('%d:%02d min/km', first_pace // 60, first_pace % 60), 'N/A') AS pace_first_third,
    coalesce(printf('%d:%02d min/km', last_pace // 60, last_pace % 60), 'N/A') AS pace_last_third
FROM thirds
