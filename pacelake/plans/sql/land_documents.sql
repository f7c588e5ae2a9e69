SELECT athlete_id, kind, doc_date, doc_id, fetched_at, kind || '_' || doc_date || '.json' AS file_name, payload,
    versions
FROM current_documents
JOIN (SELECT athlete_id, kind, doc_date, count(DISTINCT doc_id) AS versions FROM readable_documents GROUP BY ALL)
    USING (athlete_id, kind, doc_date)
