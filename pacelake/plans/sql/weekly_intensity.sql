SELECT *
FROM (
    SELECT * FROM weekly_zones_device
    UNION ALL
    SELECT * FROM weekly_zones_computed ANTI JOIN silver_hr_zones USING (athlete_id)
)
QUALIFY row_number() OVER (PARTITION BY athlete_id ORDER BY week_start DESC) <= 2
