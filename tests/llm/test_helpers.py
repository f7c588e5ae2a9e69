import random
import re
from operator import add

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pacelake.llm import tasks
from pacelake.llm.components import connected_components
from pacelake.llm.regression import Logistic, SparseRows, log_softmax
from pacelake.llm.words import Words, iter_blocks
from tests.builders import make_df, values


def to_word_lists(words: Words) -> list[list[str]]:
    flat_words = words.distinct.take(words.codes).to_pylist()
    return [flat_words[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@given(
    st.lists(st.none() | st.text(" \t\n\x0b\x1c\xa0abé"), max_size=8),
    st.integers(1, 30),
)
def test_blocks_preserve_all_words(texts, size):
    actual = [
        words
        for block in iter_blocks(pa.array(texts, pa.string()), size)
        for words in to_word_lists(Words.of(block))
    ]
    assert actual == [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]


def test_terms_ignore_case_and_punctuation_and_tokens_keep_them():
    texts = pa.array(['"Straße,STRASSE!" -- ﬁ 日本', "..."])
    assert to_word_lists(Words.terms(texts)) == [
        ["strasse", "strasse", "fi", "日", "本"],
        [],
    ]
    assert to_word_lists(Words.tokens(texts)) == [
        ['"', "Straße", ",", "STRASSE", *'!"--ﬁ日本'],
        [*"..."],
    ]


def test_tree_reduce_merges_all_partitions(spark, monkeypatch):
    monkeypatch.setattr(tasks, "FAN_IN", 2)
    df = spark.range(100, numPartitions=7)
    assert (
        tasks.reduce_partitions(
            df, lambda batches: sum(len(batch) for batch in batches), add
        )
        == 100
    )


def test_driver_receives_one_result_merged_in_partition_order(spark):
    driver_merges = []

    def collect_ids(batches):
        return [row_id for batch in batches for row_id in batch["id"].to_pylist()]

    def merge(left, right):
        driver_merges.append(right)
        return left + right

    assert tasks.reduce_partitions(
        spark.range(70, numPartitions=7), collect_ids, merge
    ) == list(range(70))
    assert len(driver_merges) == 1


def test_logistic_regression_converges_on_dense_and_sparse_features():
    rng = np.random.default_rng(0)
    dense = (rng.random((300, 12)) < 0.2).astype(float)
    targets = np.eye(3)[(dense[:, :3] + rng.random((300, 3))).argmax(axis=1)]
    for features in (dense, SparseRows(*np.nonzero(dense), dense.shape)):
        model = Logistic.fit(features, targets, penalty=1.0)
        gradient = (
            dense.T @ (np.exp(log_softmax(model.logits(features))) - targets)
            + model.weights
        )
        assert gradient == pytest.approx(0, abs=0.05)


def test_connected_components_on_chain_star_and_cycle(spark):
    chain = random.Random(1).sample(range(100), 40)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(200, 500))]
    edges += [(-1, -2), (-2, -3), (-3, -1), (7000, 7000)]
    roots = connected_components(make_df(spark, "one long, other long", edges * 2))
    groups = (chain, [*range(200, 500), 999], [-1, -2, -3])
    assert values(roots, "node", "root") == sorted(
        (n, min(group)) for group in groups for n in group if n > min(group)
    )
