WITH times AS (
    SELECT *, unnest(['5k', '10k', 'half_marathon', 'marathon']) AS distance,
        unnest(['time5K', 'time10K', 'timeHalfMarathon', 'timeMarathon']) AS member
    FROM latest_documents
    WHERE kind = 'race_predictions'
)
SELECT athlete_id, distance,
    TRY_CAST(regexp_extract(doc->>'calendarDate', '^\d{4}-\d\d-\d\d$') AS DATE) AS as_of_date,
    trunc(TRY_CAST(json_extract(doc, member)::TEXT AS DOUBLE))::BIGINT AS seconds,
    CASE WHEN seconds >= 3600 THEN printf('%d:%02d:%02d', seconds // 3600, seconds % 3600 // 60, seconds % 60)
        WHEN seconds > 0 THEN printf('%d:%02d', seconds // 60, seconds % 60) END AS formatted
FROM times
