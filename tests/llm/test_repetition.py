import random

import duckdb
import pytest

from pacelake.llm import jobs
from pacelake.llm.inputs import read_table
from pacelake.llm.repetition import (
    RepetitionThresholds,
    drop_repetitive,
    measure_repetition,
)
from tests.builders import values
from tests.comparison import assert_same_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, collect_sorted, make_prose


def run_repetition_sql(docs_df):
    with duckdb.connect() as conn:
        conn.register("documents", docs_df.toArrow())
        return conn.sql(
            jobs.REPETITION_SQL_FILE.read_text(encoding="utf-8")
        ).to_arrow_table()


def test_matches_reference_sql_on_sample_documents(spark, sample_dir):
    assert_same_rows(
        jobs.repetition_rules(spark, sample_dir),
        run_repetition_sql(read_table(spark, sample_dir, "documents")),
    )


def test_matches_reference_sql_on_edge_cases_and_repetitive_texts(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "é# ", "b\n", "b\r\n", "\n", " "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(200)]
    docs_df = documents(spark, [*EDGE_CASE_TEXTS, *texts, *texts[:5]])
    assert_same_rows(measure_repetition(docs_df), run_repetition_sql(docs_df))


def test_metric_exactly_at_threshold_passes(spark):
    words = [f"w{i:02d}" for i in range(100)]
    texts = [words[:49], words[:50], words[:80] + words[:20], words[:79] + words[:21]]
    texts += [words[:75] + words[:25], words[:74] + words[:26]]
    rows = collect_sorted(
        measure_repetition(documents(spark, list(map(" ".join, texts))))
    )
    assert [row["base_failed"] for row in rows] == [
        True,
        False,
        False,
        False,
        False,
        True,
    ]
    assert [row["kept"] for row in rows] == [False, True, True, False, False, False]
    assert (rows[2]["n_repeat_words"], rows[2]["dup_10gram_share"]) == (
        40,
        pytest.approx(0.2),
    )


def test_duplicate_lines_alone_can_reject_a_document(spark):
    docs_df = documents(
        spark,
        [
            make_prose(60, 1),
            "\n".join(f"{make_prose(10, seed)}\n{'=' * 60}" for seed in range(6)),
        ],
    )
    assert values(drop_repetitive(docs_df), "doc_id") == [0]
    assert values(
        drop_repetitive(
            docs_df, RepetitionThresholds(line_share=0.6, ngram_shares={2: 0.1})
        ),
        "doc_id",
    ) == [0, 1]
