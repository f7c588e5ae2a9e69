SELECT athlete_id, kind, doc_date, doc_id, fetched_at, value
FROM (
    SELECT athlete_id, 'sleep_data' AS kind, doc_date, sleep_score::DOUBLE AS value FROM silver_sleep
    UNION ALL
    SELECT athlete_id, 'health_telemetry', doc_date, steps FROM silver_health
    UNION ALL
    SELECT athlete_id, 'hydration', doc_date, intake_ml FROM silver_hydration
)
JOIN current_documents USING (athlete_id, kind, doc_date)
