-- The newest current document of each athlete and kind.
SELECT *
FROM current_documents
QUALIFY row_number() OVER (PARTITION BY athlete_id, kind ORDER BY doc_date DESC) = 1
