WITH moving AS (
    SELECT athlete_id, activity_id, floor(1000 / avg(enhanced_speed) + 1e-8)::BIGINT AS pace,
        round(1000 * count(*) FILTER (zone = 1) / count(*)) / 10 AS pct_z1,
        round(1000 * count(*) FILTER (zone = 2) / count(*)) / 10 AS pct_z2,
        round(1000 * count(*) FILTER (zone = 3) / count(*)) / 10 AS pct_z3,
        round(1000 * count(*) FILTER (zone = 4) / count(*)) / 10 AS pct_z4,
        round(1000 * count(*) FILTER (zone = 5) / count(*)) / 10 AS pct_z5
    FROM zoned_samples
    WHERE cadence > 0 AND enhanced_speed > 0.5
    GROUP BY ALL
)
SELECT athlete_id, activity_id, recency, run_date::DATE AS run_date,
    coalesce(total_distance_m / 1000, 0) AS distance_km, duration_min,
    printf('%d:%02d min/km', pace // 60, pace % 60) AS avg_pace,
    b.* EXCLUDE (athlete_id, activity_id, recency, run_date, total_distance_m, duration_min),
    pct_z1, pct_z2, pct_z3, pct_z4, pct_z5,
    t.* EXCLUDE (athlete_id, activity_id, moving_samples)
FROM run_biomechanics b
JOIN run_fatigue_thirds t USING (athlete_id, activity_id)
JOIN moving USING (athlete_id, activity_id)
WHERE recency <= 3
