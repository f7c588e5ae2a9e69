"""Tests for the co-trained quality classifier. The low-quality texts and the sources are synthetic."""

import numpy as np
import pytest

from pacelake.llm import cotraining
from pacelake.llm.cotraining import (
    CoTrainingConfig,
    classify_quality,
    co_train,
    extract_document_features,
    drop_low_quality,
)
from pacelake.llm.inputs import read_table
from pacelake.llm.quality_views import FEATURE_WIDTH
from pacelake.llm.regression import Logistic
from tests.builders import make_df, values
from tests.comparison import assert_same_rows
from tests.llm.texts import collect_sorted, make_prose, make_words

DOCS_SCHEMA = "doc_id long, text string, source string, lang string"
LABELS_SCHEMA = "doc_id long, quality int"


def make_spam_text(keyword: str, seed: int) -> str:
    """Generate keyword-stuffed prose by replacing every sixth word with `keyword`."""
    words = make_prose(120, seed).split(" ")
    words[::6] = [keyword] * len(words[::6])
    return " ".join(words)


@pytest.fixture(scope="module")
def shouting(spark):
    """Return a corpus in which every fourth document is low-quality, all-caps text."""
    texts = [
        make_prose(90, seed) if seed % 4 else "!! ".join(make_words(90, seed)).upper()
        for seed in range(120)
    ]
    return make_df(
        spark,
        DOCS_SCHEMA,
        [(doc_id, text, None, "en") for doc_id, text in enumerate(texts)],
    ).coalesce(2)


def test_predicts_held_out_labels_with_calibrated_scores(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    scores = classify_quality(docs, labels.where("doc_id < 500"))
    held_out = scores.join(labels.where("doc_id >= 500"), "doc_id").toPandas()
    assert (held_out.kept == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.9
    assert (held_out.kept == held_out.quality).mean() > 0.98
    for score in (
        held_out.content_score,
        held_out.metadata_score,
        held_out.quality_score,
    ):
        assert ((score - held_out.quality) ** 2).mean() < 0.03


def test_content_view_learns_unlabelled_spam_from_metadata_pseudo_labels(spark):
    keywords = [
        "kalomi" if doc_id % 2 else "casino" if doc_id < 40 else "tablet"
        for doc_id in range(400)
    ]
    rows = [
        (n, make_spam_text(keyword, n), "library" if n % 2 else "farm", "en")
        for n, keyword in enumerate(keywords)
    ]
    rows = [
        (n, make_prose(120, n), *rest) if n % 4 == 1 else (n, text, *rest)
        for n, text, *rest in rows
    ]
    rows += [
        (n, make_spam_text("tablet", n), "elsewhere", "en") for n in range(400, 420)
    ]
    docs = make_df(spark, DOCS_SCHEMA, rows).coalesce(2)
    labels = make_df(
        spark, LABELS_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(40)]
    )
    baseline_score, cotrained_score = (
        np.mean(
            values(
                classify_quality(docs, labels, config).where("doc_id >= 400"),
                "content_score",
            )
        )
        for config in (
            CoTrainingConfig(rounds=0),
            CoTrainingConfig(rounds=2, labels_per_round=100),
        )
    )
    assert cotrained_score < 0.3 < 0.5 < baseline_score


def test_respects_label_limits_and_is_independent_of_partitioning(spark, shouting):
    labels = make_df(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(120)]
    )
    config = CoTrainingConfig(max_labelled=40, rounds=1, labels_per_round=20)
    assert all(
        20 <= count <= 21
        for count in co_train(
            extract_document_features(shouting), labels, config
        ).pseudo_labels
    )
    scores = classify_quality(shouting, labels, config)
    assert_same_rows(classify_quality(shouting.repartition(5), labels, config), scores)
    high_quality_ids = [doc_id for doc_id in range(120) if doc_id % 4]
    assert values(scores.where("kept"), "doc_id") == high_quality_ids
    assert (
        values(drop_low_quality(shouting, labels, config), "doc_id") == high_quality_ids
    )


def test_pseudo_labels_match_brute_force_ranking(spark):
    rng = np.random.default_rng(0)
    rows = [
        row.tobytes() for row in rng.integers(0, 256, (300, FEATURE_WIDTH), np.uint8)
    ]
    weights = (
        rng.normal(0, 0.5, (view.stop - view.start, 2)) for view in cotraining.VIEWS
    )
    models = [
        Logistic(view_weights - view_weights.mean(axis=0), np.zeros(2))
        for view_weights in weights
    ]
    features_df = make_df(
        spark, "features binary", [(row,) for row in rows * 2]
    ).repartition(5)
    pseudo_labels = cotraining._select_pseudo_labels(features_df, models, [7, 200], 0.9)

    def log_odds(row: bytes, view: int) -> float:
        return models[view].log_odds(
            np.frombuffer(row, np.uint8)[None, cotraining.VIEWS[view]] / 255
        )[0]

    for teacher in (0, 1):
        for selected, sign, quota in zip(pseudo_labels[teacher], (-1, 1), (7, 200)):
            candidates = (
                row for row in rows if sign * (log_odds(row, 0) + log_odds(row, 1)) > 0
            )
            ranked = sorted(
                ((sign * log_odds(row, teacher), row) for row in candidates),
                reverse=True,
            )
            assert [row.tobytes() for row in selected] == [
                row for confidence, row in ranked if confidence >= np.log(9)
            ][:quota]
            assert len(selected) >= 7


def test_missing_metadata_columns_are_treated_as_null(spark, shouting):
    feature_dfs = (
        extract_document_features(docs) for docs in (shouting, shouting.drop("source"))
    )
    assert_same_rows(*feature_dfs)


@pytest.mark.parametrize(
    "labels", [[], [(1, 1), (0, 0), (0, 1), (4, None), (None, 0), (8, 7), (999, 0)]]
)
def test_keeps_all_documents_when_a_class_has_no_valid_labels(spark, shouting, labels):
    rows = collect_sorted(
        classify_quality(shouting, make_df(spark, LABELS_SCHEMA, labels))
    )
    assert [(row["quality_score"], row["kept"]) for row in rows] == [(0.5, True)] * 120
