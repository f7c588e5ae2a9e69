-- What repetition_rules returns with the default limits, as plain DuckDB SQL. The tests compare the two.
WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
lines AS (
    SELECT row_no, count(*) AS copies, length(line) AS chars
    FROM (SELECT row_no, unnest(string_split(text, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    GROUP BY row_no, line
),
line_counts AS (
    SELECT row_no, sum(copies - 1) AS repeated, sum((copies - 1) * chars) / sum(copies * chars) AS line_share
    FROM lines
    GROUP BY row_no
),
words AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
ngrams AS (
    SELECT row_no, size, place, count(*) OVER same AS copies, place > min(place) OVER same AS later
    FROM (
        SELECT row_no, place, ahead, unnest([3, 5, 7, 10]) AS size
        FROM (
            SELECT *,
                list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
            FROM words
        )
    )
    WHERE len(ahead) >= size
    WINDOW same AS (PARTITION BY row_no, array_to_string(ahead[:size], ' '))
),
covered AS (
    SELECT row_no, size, place, bool_or(later) AS later
    FROM (SELECT row_no, size, later, unnest(range(place, place + size)) AS place FROM ngrams WHERE copies > 1)
    GROUP BY ALL
),
coverage AS (
    SELECT row_no, count(*) FILTER (size = 3) AS repeat_words,
        sum(length(word)) FILTER (later AND size = 3) AS chars_3,
        sum(length(word)) FILTER (later AND size = 5) AS chars_5,
        sum(length(word)) FILTER (later AND size = 7) AS chars_7,
        sum(length(word)) FILTER (later AND size = 10) AS chars_10
    FROM covered JOIN words USING (row_no, place)
    GROUP BY row_no
),
measures AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
        coalesce(repeated, 0)::BIGINT AS n_dup_lines,
        coalesce(repeat_words, 0) AS n_repeat_words,
        coalesce(line_share, 0) AS dup_line_share,
        coalesce(chars_3 / word_chars, 0) AS dup_3gram_share,
        coalesce(chars_5 / word_chars, 0) AS dup_5gram_share,
        coalesce(chars_7 / word_chars, 0) AS dup_7gram_share,
        coalesce(chars_10 / word_chars, 0) AS dup_10gram_share
    FROM texts LEFT JOIN line_counts USING (row_no) LEFT JOIN coverage USING (row_no)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND dup_line_share <= 0.25 AND dup_3gram_share <= 0.35 AND dup_5gram_share <= 0.28
        AND dup_7gram_share <= 0.24 AND dup_10gram_share <= 0.2 AS kept,
    dup_line_share, dup_3gram_share, dup_5gram_share, dup_7gram_share, dup_10gram_share
FROM measures
