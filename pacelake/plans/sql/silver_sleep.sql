SELECT athlete_id, doc_date,
    TRY_CAST(regexp_extract(night->>'calendarDate', '^\d{4}-\d\d-\d\d$') AS DATE) AS date,
    trunc(TRY_CAST((night->'sleepTimeSeconds')::TEXT AS DOUBLE))::BIGINT AS sleep_time_seconds,
    trunc(TRY_CAST((night->'deepSleepSeconds')::TEXT AS DOUBLE))::BIGINT AS deep_sleep_seconds,
    trunc(TRY_CAST((night->'lightSleepSeconds')::TEXT AS DOUBLE))::BIGINT AS light_sleep_seconds,
    trunc(TRY_CAST((night->'remSleepSeconds')::TEXT AS DOUBLE))::BIGINT AS rem_sleep_seconds,
    trunc(TRY_CAST((night->'awakeSleepSeconds')::TEXT AS DOUBLE))::BIGINT AS awake_sleep_seconds,
    trunc(TRY_CAST((score->'value')::TEXT AS DOUBLE))::BIGINT AS sleep_score,
    if(json_type(score, 'qualifierKey') = 'VARCHAR', score->>'qualifierKey', NULL) AS sleep_score_qualifier,
    TRY_CAST((night->'avgHeartRate')::TEXT AS DOUBLE) AS avg_heart_rate,
    TRY_CAST((night->'averageRespirationValue')::TEXT AS DOUBLE) AS avg_respiration,
    TRY_CAST((night->'averageSpO2Value')::TEXT AS DOUBLE) AS avg_spo2,
    TRY_CAST((night->'avgSleepStress')::TEXT AS DOUBLE) AS avg_stress,
    if(json_type(night, 'sleepScoreFeedback') = 'VARCHAR', night->>'sleepScoreFeedback', NULL)
        AS sleep_score_feedback
FROM (
    SELECT *, doc->'dailySleepDTO' AS night, doc->'$.dailySleepDTO.sleepScores.overall' AS score
    FROM current_documents
    WHERE kind = 'sleep_data'
)
