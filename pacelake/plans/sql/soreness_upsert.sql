WITH entries AS (
    SELECT athlete_id, unnest(json_keys(doc)) AS key, unnest(doc->'$.*') AS entry,
        generate_subscripts(json_keys(doc), 1) AS position
    FROM latest_documents
    WHERE kind = 'daily_inputs'
), saved AS (
    SELECT athlete_id, TRY_CAST(regexp_extract(key, '^\d{4}-\d\d-\d\d$') AS DATE) AS date,
        trunc(TRY_CAST((entry->'soreness')::TEXT AS DOUBLE))::BIGINT AS previous_soreness
    FROM entries
    QUALIFY position = max(position) OVER (PARTITION BY athlete_id, key)
        AND date IS NOT NULL AND previous_soreness BETWEEN 1 AND 10
)
SELECT athlete_id, date, coalesce(written, previous_soreness) AS soreness, previous_soreness,
    CASE WHEN written IS NULL THEN 'kept' WHEN previous_soreness IS NULL THEN 'inserted' ELSE 'updated' END
        AS action
FROM saved
FULL JOIN (SELECT athlete_id, entry_date AS date, soreness AS written FROM deciding_checkins)
    USING (athlete_id, date)
