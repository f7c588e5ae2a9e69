SELECT athlete_id, doc_date,
    TRY_CAST(regexp_extract(doc->>'date', '^\d{4}-\d\d-\d\d$') AS DATE) AS date,
    trunc(TRY_CAST((summary->'restingHeartRate')::TEXT AS DOUBLE))::BIGINT AS resting_heart_rate,
    trunc(TRY_CAST((summary->'averageStressLevel')::TEXT AS DOUBLE))::BIGINT AS avg_stress_level,
    trunc(TRY_CAST((summary->'totalSteps')::TEXT AS DOUBLE))::BIGINT AS steps,
    TRY_CAST((summary->'activeKilocalories')::TEXT AS DOUBLE) AS active_calories,
    TRY_CAST((summary->'totalDistanceMeters')::TEXT AS DOUBLE) AS total_distance_meters,
    trunc(TRY_CAST((hrv->'weeklyAvg')::TEXT AS DOUBLE))::BIGINT AS hrv_weekly_avg,
    trunc(TRY_CAST((hrv->'lastNightAvg')::TEXT AS DOUBLE))::BIGINT AS hrv_last_night_avg,
    if(json_type(hrv, 'status') = 'VARCHAR', hrv->>'status', NULL) AS hrv_status,
    trunc(TRY_CAST((doc->'$.body_battery[0].bodyBatteryValuesArray[#-1][1]')::TEXT AS DOUBLE))::BIGINT
        AS body_battery_end,
    if(json_type(training, 'trainingStatusPhrase') = 'VARCHAR', training->>'trainingStatusPhrase', NULL)
        AS training_status_phrase,
    TRY_CAST((training->'$.mostRecentVO2Max.generic.vo2MaxPreciseValue')::TEXT AS DOUBLE) AS vo2_max
FROM (
    SELECT *, doc->'summary' AS summary, doc->'$.hrv.hrvSummary' AS hrv, doc->'training_status' AS training
    FROM current_documents
    WHERE kind = 'health_telemetry'
)
