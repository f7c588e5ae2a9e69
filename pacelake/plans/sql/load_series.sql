-- The daily load of both sets of run scores, in tenths until the end.
WITH scored AS (
    SELECT recent, athlete_id, run_date AS date, sum(round(tss * 10)) AS tenths
    FROM run_scores
    WHERE tss IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT recent, athlete_id, unnest(generate_series(min(date), DATE '2025-03-14', INTERVAL 1 DAY))::DATE AS date
    FROM scored
    GROUP BY recent, athlete_id
), histories AS (
    SELECT recent, athlete_id, date,
        list(coalesce(tenths, 0)) OVER (PARTITION BY recent, athlete_id ORDER BY date) AS so_far
    FROM calendar
    LEFT JOIN scored USING (recent, athlete_id, date)
)
SELECT recent, athlete_id, date, so_far[-1] / 10 AS tss,
    round_even(list_reduce(so_far, lambda fatigue, stress: 0.75 * fatigue + 0.25 * stress), 0) / 10 AS atl,
    round_even(list_avg(so_far[-42:]), 0) / 10 AS ctl,
    round(ctl - atl, 1) AS tsb
FROM histories
