WITH calendar AS (
    SELECT athlete_id, unnest(generate_series(min(date), DATE '2025-03-14', INTERVAL 1 DAY))::DATE AS date
    FROM training_activities
    GROUP BY athlete_id
), days AS (
    SELECT athlete_id, date, coalesce(sum(activity_training_load), 0) AS day_load
    FROM calendar
    LEFT JOIN training_activities USING (athlete_id, date)
    GROUP BY ALL
)
SELECT *, sum(day_load) OVER (history ROWS 6 PRECEDING) / 7 AS acute_load,
    sum(day_load) OVER (history ROWS 27 PRECEDING) / 28 AS chronic_load,
    if(row_number() OVER history > 27, acute_load / nullif(chronic_load, 0), NULL) AS ratio
FROM days
WINDOW history AS (PARTITION BY athlete_id ORDER BY date)
