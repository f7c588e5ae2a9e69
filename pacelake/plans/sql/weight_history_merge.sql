SELECT athlete_id, date, doc_date AS snapshot_date, weight_kg, source_type,
    count(DISTINCT doc_date) OVER (PARTITION BY athlete_id, date) AS snapshots
FROM weigh_ins
WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY athlete_id, date ORDER BY doc_date DESC, entry_no DESC) = 1
