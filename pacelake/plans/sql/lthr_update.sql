WITH estimates AS (
    SELECT athlete_id, TRY_CAST((doc->'$.speed_and_heart_rate.heartRate')::TEXT AS DOUBLE) AS estimate
    FROM latest_documents
    WHERE kind = 'lactate_threshold' AND estimate <> 0
)
SELECT athlete_id, a.lthr AS old_lthr, coalesce(trunc(estimate)::BIGINT, a.lthr) AS lthr,
    estimate IS NOT NULL AND trunc(estimate) IS DISTINCT FROM a.lthr AS changed
FROM athletes a
FULL JOIN estimates USING (athlete_id)
