-- The 20 best documents for each benchmark item, by scoring every document that shares a term with it.
WITH terms AS (
    SELECT is_item, id, term, count(*) AS tf
    FROM (
        SELECT is_item, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM (
            SELECT false AS is_item, doc_id AS id, text FROM documents UNION SELECT true, item_id, text FROM benchmark
        )
    )
    GROUP BY ALL
),
postings AS (SELECT id AS doc_id, term, tf FROM terms WHERE NOT is_item),
lengths AS (SELECT doc_id, sum(tf)::BIGINT AS n FROM postings GROUP BY doc_id),
normalisers AS (SELECT doc_id, 75 + (25 * n * count(*) OVER ()) // (sum(n) OVER ())::BIGINT AS m FROM lengths),
weights AS (
    SELECT term, floor(1000 * ln((2 * (SELECT count(*) FROM lengths) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings
    GROUP BY term
),
scores AS (
    SELECT item_id, doc_id, sum(repeats * w * ((1000000000 * tf) // (1000 * tf + 12 * m)))::BIGINT AS score
    FROM (SELECT id AS item_id, term, tf AS repeats FROM terms WHERE is_item)
    JOIN weights USING (term)
    JOIN postings USING (term)
    JOIN normalisers USING (doc_id)
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 20
