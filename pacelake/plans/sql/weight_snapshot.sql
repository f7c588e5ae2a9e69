SELECT athlete_id, count(*) AS entry_count, min(date) AS first_date, max(date) AS latest_date,
    last(weight_kg ORDER BY date, entry_no) AS latest_kg,
    if(entry_count > 1, round(latest_kg - first(weight_kg ORDER BY date, entry_no), 2), NULL)
        AS delta_kg_over_period
FROM weight_trend
GROUP BY athlete_id
