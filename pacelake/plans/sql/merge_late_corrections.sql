SELECT athlete_id, doc_date, doc_id, fetched_at, resting_heart_rate, steps, hrv_last_night_avg, body_battery_end,
    CASE WHEN fetched_at < TIMESTAMP '2025-03-10' THEN 'kept'
        WHEN first_fetched_at >= TIMESTAMP '2025-03-10' THEN 'inserted' ELSE 'updated' END AS action
FROM silver_health
JOIN current_documents USING (athlete_id, doc_date)
JOIN (SELECT athlete_id, kind, doc_date, min(fetched_at) AS first_fetched_at FROM readable_documents GROUP BY ALL)
    USING (athlete_id, kind, doc_date)
WHERE kind = 'health_telemetry'
