WITH chosen AS (
    SELECT *
    FROM health_responses
    WHERE section IN ('summary', 'body_battery', 'hrv', 'stress', 'training_status') AND json_valid(payload)
    QUALIFY row_number() OVER (
        PARTITION BY athlete_id, doc_date, section ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT athlete_id, doc_date,
    max(payload) FILTER (section = 'summary') AS summary,
    max(payload) FILTER (section = 'body_battery') AS body_battery,
    max(payload) FILTER (section = 'hrv') AS hrv,
    max(payload) FILTER (section = 'stress') AS stress,
    max(payload) FILTER (section = 'training_status') AS training_status,
    max(fetched_at) AS fetched_at,
    count(*) = 5 AS complete
FROM chosen
GROUP BY ALL
