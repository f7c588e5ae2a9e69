SELECT * EXCLUDE (doc_date)
FROM weigh_ins
SEMI JOIN (SELECT * FROM latest_documents WHERE kind = 'weight_history') USING (athlete_id, doc_date)
