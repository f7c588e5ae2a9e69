SELECT athlete_id, doc_date,
    TRY_CAST(regexp_extract(doc->>'calendarDate', '^\d{4}-\d\d-\d\d$') AS DATE) AS date,
    TRY_CAST((doc->'valueInML')::TEXT AS DOUBLE) AS intake_ml,
    TRY_CAST((doc->'goalInML')::TEXT AS DOUBLE) AS goal_ml,
    TRY_CAST((doc->'sweatLossInML')::TEXT AS DOUBLE) AS sweat_loss_ml,
    TRY_CAST((doc->'activityIntakeInML')::TEXT AS DOUBLE) AS activity_intake_ml,
    if(json_type(doc, 'lastEntryTimestampLocal') = 'VARCHAR', doc->>'lastEntryTimestampLocal', NULL)
        AS last_entry_local
FROM current_documents
WHERE kind = 'hydration' AND date IS NOT NULL
