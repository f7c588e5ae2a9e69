"""Test the stratified index against brute-force BM25 scoring of every query-document pair."""

import math
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pacelake.llm import jobs
from pacelake.llm.lexical_search import TERM_PATTERN, LexicalIndex, build_index
from pacelake.llm.postings import (
    MAX_DOCUMENTS,
    Bm25,
    Segment,
    count_terms,
    build_postings,
)
from pacelake.session import temporary_settings
from tests.builders import NO_BROADCAST, make_df, values
from tests.comparison import assert_same_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, make_prose

DOCS = "doc_id long, text string"
QUERIES = "item_id long, text string"


def terms(text: str | None) -> list[str]:
    return re.findall(TERM_PATTERN, (text or "").encode().lower().decode())


def reference_search(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    counts = [(doc_id, tf) for doc_id, text in docs if (tf := Counter(terms(text)))]
    total_terms = sum(tf.total() for _, tf in counts)
    doc_freq = Counter(term for _, tf in counts for term in tf)

    def bm25_score(tf: Counter, query: list[str]) -> int:
        length_norm = 75 + 25 * tf.total() * len(counts) // total_terms
        idfs = (
            math.floor(
                1000 * math.log((2 * len(counts) + 2) / (2 * doc_freq[term] + 1))
            )
            for term in query
        )
        return sum(
            idf * (10**9 * tf[term] // (1000 * tf[term] + 12 * length_norm))
            for idf, term in zip(idfs, query)
        )

    hits = []
    for item_id, text in queries:
        scored = [
            (doc_id, score)
            for doc_id, tf in counts
            if (score := bm25_score(tf, terms(text)))
        ]
        scored.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0]))
        hits += [(item_id, rank, *hit) for rank, hit in enumerate(scored[:k], 1)]
    return hits


def to_hit_tuples(df) -> list[tuple]:
    return values(df, "item_id", "rank", "doc_id", "score")


def test_sample_search_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'")
        expected = conn.sql(
            jobs.RANKING_SQL_FILE.read_text(encoding="utf-8")
        ).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_rows(jobs.benchmark_search(spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("segment_bytes", "block_terms"), [(1 << 20, 1000), (1500, 40)]
)
def test_ranking_is_exact_and_breaks_ties_by_id_for_any_segment_and_block_size(
    spark, tmp_path, segment_bytes, block_terms
):
    texts = [make_prose(5 + seed * seed % 150, seed % 170) for seed in range(300)] + [
        "ka lo tie"
    ] * 100
    docs = [(i * 7919 % 1009, text) for i, text in enumerate(texts)]
    queries = list(
        enumerate(
            [
                "tie",
                "KA ka, lo",
                "absent",
                *(make_prose(1 + seed, seed) for seed in range(20)),
            ]
        )
    )
    with temporary_settings(spark, NO_BROADCAST):
        build_index(
            make_df(spark, DOCS, docs).repartition(3),
            str(tmp_path / "index"),
            segment_bytes=segment_bytes,
        )
        result = LexicalIndex(spark, str(tmp_path / "index")).search(
            make_df(spark, QUERIES, queries), 5, block_terms
        )
        assert to_hit_tuples(result) == reference_search(docs, queries, 5)


def test_prunes_strata_that_cannot_reach_top_k():
    texts = pa.array([" ".join(["needle", *["hay"] * length]) for length in range(400)])
    scorer = Bm25(len(texts), int(count_terms(texts).sum()))
    normalisers, postings = build_postings(texts, scorer)
    segment = Segment(
        postings["runs"], postings["places"], normalisers, len(texts), scorer
    )
    doc_indices, _ = segment.best(
        np.array([postings["term"].index("needle").as_py()]), np.array([1000]), 3
    )
    assert doc_indices.tolist() == [0, 1, 2] and segment.visited < len(normalisers) / 10


def test_handles_edge_case_documents_and_queries(spark):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, make_prose(200_000, 1) + " last"),
        *[(51, "one two")] * 2,
        (None, "one two"),
    ]
    queries = [
        (None, "two"),
        *enumerate(EDGE_CASE_TEXTS),
        (50, "LAST"),
        (51, make_prose(3000, 2)),
        (52, "one"),
    ]
    conflicting_cols = dict.fromkeys(
        ["term", "query", "segment", "block", "score", "rank", "n"], F.lit("theirs")
    )
    queries_df = make_df(
        spark, QUERIES, [*queries, queries[0], (52, "words")]
    ).withColumns(conflicting_cols | {"doc_id": F.lit(0)})
    result = build_index(
        make_df(spark, DOCS, docs).withColumns(conflicting_cols)
    ).search(queries_df)
    assert to_hit_tuples(result) == reference_search(
        docs, [*queries[:-1], (52, "one words")], 20
    )


def test_handles_more_documents_than_segment_limit(spark):
    count = MAX_DOCUMENTS + 10
    docs = spark.range(count, numPartitions=1).selectExpr(
        "id AS doc_id", f"if(id = {count - 1}, 'b', 'a') AS text"
    )
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100000"}
    ):
        assert values(
            build_index(docs).search(make_df(spark, QUERIES, [(1, "b")])), "doc_id"
        ) == [count - 1]


@pytest.mark.parametrize(
    ("texts", "queries"),
    [([], [(1, "a")]), ([None, "..."], [(1, "a")]), (["a", "b"], [])],
)
def test_returns_no_hits_without_terms_or_queries(spark, texts, queries):
    assert (
        to_hit_tuples(
            build_index(documents(spark, texts)).search(
                make_df(spark, QUERIES, queries)
            )
        )
        == []
    )
