-- The entries of all current weight snapshots.
WITH entries AS (
    SELECT athlete_id, doc_date, unnest(list) AS entry, generate_subscripts(list, 1) AS entry_no
    FROM (SELECT *, doc->'$.dailyWeightSummaries[*]' AS list FROM current_documents WHERE kind = 'weight_history')
)
SELECT athlete_id, doc_date, entry_no,
    TRY_CAST(regexp_extract(entry->>'summaryDate', '^\d{4}-\d\d-\d\d$') AS DATE) AS date,
    round_even(nullif(TRY_CAST((scale->'weight')::TEXT AS DOUBLE), 0) / 10, 0) / 100 AS weight_kg,
    TRY_CAST((scale->'bmi')::TEXT AS DOUBLE) AS bmi,
    TRY_CAST((scale->'bodyFat')::TEXT AS DOUBLE) AS body_fat_pct,
    round_even(nullif(TRY_CAST((scale->'muscleMass')::TEXT AS DOUBLE), 0) / 10, 0) / 100 AS muscle_mass_kg,
    if(json_type(scale, 'sourceType') = 'VARCHAR', scale->>'sourceType', NULL) AS source_type
FROM (SELECT *, entry->'latestWeight' AS scale FROM entries)
