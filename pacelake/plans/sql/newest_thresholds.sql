-- Each athlete's threshold: the newest valid estimate, or else that of the profile.
WITH estimates AS (
    SELECT athlete_id, TRY_CAST((doc->'$.speed_and_heart_rate.heartRate')::TEXT AS DOUBLE) AS estimate
    FROM readable_documents
    WHERE kind = 'lactate_threshold' AND estimate <> 0
    QUALIFY row_number() OVER (PARTITION BY athlete_id ORDER BY doc_date DESC, fetched_at DESC, doc_id DESC) = 1
)
SELECT athlete_id, coalesce(trunc(estimate)::BIGINT, lthr) AS lthr
FROM athletes
FULL JOIN estimates USING (athlete_id)
