WITH pairs AS (
    SELECT athlete_id, lag_days, hrv,
        coalesce((
            SELECT round(sum(minutes), 9)
            FROM run_spans r
            WHERE r.athlete_id = h.athlete_id AND r.date = h.date - lag_days
        ), 0) AS load
    FROM (SELECT *, unnest([1, 2, 3]) AS lag_days FROM health_days WHERE hrv IS NOT NULL) h
)
SELECT athlete_id, lag_days::BIGINT AS lag_days, count(*) AS pair_count,
    count(*) FILTER (load > 0) AS loaded_days,
    if(count(*) >= 3 AND count(DISTINCT load) > 1 AND count(DISTINCT hrv) > 1, round(corr(load, hrv), 9), NULL)
        AS correlation
FROM pairs
GROUP BY ALL
