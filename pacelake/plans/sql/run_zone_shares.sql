SELECT athlete_id, activity_id,
    coalesce(max(pct_z1), round(1000 * count(*) FILTER (zone = 1) / count(*)) / 10) AS pct_z1,
    coalesce(max(pct_z2), round(1000 * count(*) FILTER (zone = 2) / count(*)) / 10) AS pct_z2,
    coalesce(max(pct_z3), round(1000 * count(*) FILTER (zone = 3) / count(*)) / 10) AS pct_z3,
    coalesce(max(pct_z4), round(1000 * count(*) FILTER (zone = 4) / count(*)) / 10) AS pct_z4,
    coalesce(max(pct_z5), round(1000 * count(*) FILTER (zone = 5) / count(*)) / 10) AS pct_z5,
    if(count(date) > 0, 'garmin', 'friel_fallback') AS source
FROM zoned_samples
LEFT JOIN silver_hr_zones USING (athlete_id, activity_id)
GROUP BY athlete_id, activity_id
