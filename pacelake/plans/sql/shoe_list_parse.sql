WITH lines AS (
    SELECT edit_id, athlete_id, unnest(list) AS line, generate_subscripts(list, 1) AS line_no
    FROM (SELECT DISTINCT edit_id, athlete_id, string_split(shoes_text, chr(10)) AS list FROM profile_edits)
), split AS (
    SELECT *, [trim(piece, ' ' || chr(9) || chr(13)) FOR piece IN string_split(line, '|')] AS pieces FROM lines
)
SELECT edit_id, line_no, athlete_id, pieces[1] AS name,
    TRY_CAST(regexp_extract(pieces[2], '^\d{4}-\d\d-\d\d$') AS DATE) AS start_date,
    if(len(pieces) = 2, 600, TRY_CAST(regexp_extract(pieces[3], '^\d{1,9}$') AS BIGINT)) AS max_km,
    start_date IS NOT NULL AND max_km IS NOT NULL AS valid
FROM split
WHERE len(pieces) >= 2
