WITH days AS (
    SELECT athlete_id, entry_no, date, weight_kg, date - min(date) OVER (PARTITION BY athlete_id) AS day_no
    FROM silver_weight
    WHERE weight_kg IS NOT NULL AND date BETWEEN DATE '2025-02-12' AND DATE '2025-03-14'
), lines AS (
    SELECT athlete_id, regr_slope(weight_kg, day_no) AS slope, regr_intercept(weight_kg, day_no) AS intercept
    FROM days
    GROUP BY ALL
    HAVING count(DISTINCT date) > 1
)
SELECT days.*, round(slope, 9) AS slope_kg_per_day, intercept + slope * day_no AS fitted_kg
FROM days
LEFT JOIN lines USING (athlete_id)
