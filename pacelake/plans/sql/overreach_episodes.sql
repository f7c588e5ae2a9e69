WITH days AS (
    SELECT *, count(*) FILTER (tsb > -10) OVER (PARTITION BY athlete_id ORDER BY date) AS better_days
    FROM training_load_backfill
)
SELECT athlete_id, min(date) AS start_date, max(date) AS end_date, count(*) AS days, min(tsb) AS min_tsb,
    first(date ORDER BY tsb, date) AS worst_date, count(*) FILTER (tsb <= -25) AS critical_days,
    sum(tss) AS total_tss, max(date) = DATE '2025-03-14' AS ongoing
FROM days
WHERE tsb <= -10
GROUP BY athlete_id, better_days
