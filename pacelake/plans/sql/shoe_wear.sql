WITH owned AS (
    SELECT * REPLACE (coalesce(start_date, DATE '2000-01-01') AS start_date) FROM profile_shoes
), runs AS (
    SELECT owned.*, activity_id, max(distance) AS metres
    FROM owned
    LEFT JOIN run_samples s ON s.athlete_id = owned.athlete_id AND ts >= start_date
    GROUP BY ALL
)
SELECT athlete_id, shoe_no, name, start_date, max_km, coalesce(sum(metres), 0) / 1000 AS km_used,
    if(max_km = 0, 0, 100 * km_used / max_km) AS pct_life_used,
    CASE WHEN pct_life_used >= 90 THEN 'replace soon' WHEN pct_life_used >= 75 THEN 'monitor' ELSE 'ok' END
        AS status,
    CASE WHEN pct_life_used >= 90 THEN 'red' WHEN pct_life_used >= 70 THEN 'orange' ELSE 'green' END AS color
FROM runs
GROUP BY athlete_id, shoe_no, name, start_date, max_km
