SELECT athlete_id, date_trunc('week', ts)::DATE AS week_start,
    count(*) FILTER (zone = 1) AS z1_samples,
    count(*) FILTER (zone = 2) AS z2_samples,
    count(*) FILTER (zone = 3) AS z3_samples,
    count(*) FILTER (zone = 4) AS z4_samples,
    count(*) FILTER (zone = 5) AS z5_samples,
    count(*) AS sample_count, 100 * count(*) FILTER (zone <= 2) / count(*) AS easy_pct
FROM zoned_samples
WHERE heart_rate IS NOT NULL
GROUP BY ALL
