WITH days AS (
    SELECT athlete_id, doc_date, TRY_CAST((doc->'$.speed_and_heart_rate.heartRate')::TEXT AS DOUBLE) AS estimate
    FROM readable_documents
    WHERE kind = 'lactate_threshold' AND estimate <> 0
    QUALIFY row_number() OVER (PARTITION BY athlete_id, doc_date ORDER BY fetched_at DESC, doc_id DESC) = 1
),
steps AS (
    SELECT athlete_id, doc_date AS valid_from, trunc(estimate)::BIGINT AS lthr,
        lag(trunc(estimate)::BIGINT) OVER (PARTITION BY athlete_id ORDER BY doc_date) AS old_lthr
    FROM days
)
SELECT athlete_id, valid_from, lead(valid_from) OVER (PARTITION BY athlete_id ORDER BY valid_from) - 1 AS valid_to,
    lthr, old_lthr
FROM steps
WHERE lthr IS DISTINCT FROM old_lthr
