WITH applied AS (
    SELECT *
    FROM profile_edits
    WHERE target_pace_min_per_km BETWEEN 3 AND 10
    QUALIFY row_number() OVER (PARTITION BY athlete_id ORDER BY saved_at DESC, edit_id DESC) = 1
), resulting_shoes AS (
    SELECT * FROM profile_shoes ANTI JOIN applied USING (athlete_id)
    UNION ALL
    SELECT athlete_id, line_no, name, start_date, max_km
    FROM shoe_list_parse
    SEMI JOIN applied USING (edit_id)
    WHERE valid
), lists AS (
    SELECT athlete_id, count(*) AS shoe_count,
        string_agg(concat(name, ' | ', start_date, ' | ', max_km), chr(10) ORDER BY shoe_no) AS text
    FROM resulting_shoes
    GROUP BY ALL
)
SELECT athlete_id, edit_id, lthr,
    if(edit_id IS NULL, a.target_race_date, e.target_race_date) AS target_race_date,
    coalesce(round_even(e.target_pace_min_per_km * 1000, 0) / 1000, a.target_pace_min_per_km)
        AS target_pace_min_per_km,
    coalesce(shoe_count, 0) AS shoe_count, coalesce(text, '') AS shoes_text
FROM athletes a
FULL JOIN applied e USING (athlete_id)
LEFT JOIN lists USING (athlete_id)
