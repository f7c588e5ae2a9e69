-- Every distinct fetch whose payload is one JSON object.
SELECT DISTINCT *, TRY_CAST(payload AS JSON) AS doc
FROM (SELECT * FROM daily_docs UNION ALL SELECT * FROM snapshot_docs)
WHERE json_type(TRY_CAST(payload AS JSON)) = 'OBJECT'
