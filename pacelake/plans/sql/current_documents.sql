-- The last readable fetch of each athlete, kind and date.
SELECT *
FROM readable_documents
QUALIFY row_number() OVER (PARTITION BY athlete_id, kind, doc_date ORDER BY fetched_at DESC, doc_id DESC) = 1
