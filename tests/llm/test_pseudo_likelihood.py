import random
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from pacelake.llm import pseudo_likelihood
from pacelake.llm.inputs import read_table
from pacelake.llm.pseudo_likelihood import (
    MaskedModel,
    TrainingConfig,
    score_documents,
    train_and_score,
    train_masked_model,
)
from pacelake.llm.regression import log_softmax
from pacelake.llm.window_network import (
    NUM_PREFIX_CLASSES,
    ForwardPass,
    Trainer,
    init_weights,
    encode_rare_symbols,
)
from pacelake.session import temporary_settings
from tests.llm.texts import documents, collect_sorted

SMALL_TRAINING_CONFIG = TrainingConfig(groups=8, endings=8, epochs=3, batch=64)

# Rare tokens share the first two of the twelve output classes. Include one rare symbol per prefix class in each.
_CLASSES = np.arange(2 * NUM_PREFIX_CLASSES)
SYMBOLS = np.append(
    encode_rare_symbols(
        *np.divmod(_CLASSES, NUM_PREFIX_CLASSES), _CLASSES.astype(np.uint64)
    ),
    np.arange(2, 12),
)


def make_patterned_texts(count: int, seed: int) -> list[str]:
    """Generate texts of three-word phrases where right context predicts the first word and left context the last."""
    rng = random.Random(seed)
    return [
        " ".join(f"open{n} mid{n} close{n}" for n in rng.choices(range(12), k=30))
        for _ in range(count)
    ]


def reference_log_prob(weights: dict, context: list[int], target: int) -> float:
    hidden = np.append(
        np.tanh(
            weights["embeddings"][context].ravel() @ weights["hidden"]
            + weights["hidden_bias"]
        ),
        1,
    )
    group, member = divmod(target, weights["member"].shape[2])
    return (
        log_softmax(hidden @ weights["group"])[group]
        + log_softmax(hidden @ weights["member"][group])[member]
    )


def to_dense_gradients(forward_pass: ForwardPass, weights: dict) -> dict:
    grads = forward_pass.gradients()
    hashed_grad = np.zeros_like(weights["hashed"])
    np.add.at(hashed_grad, forward_pass.hashes, grads["hashed"])
    return grads | {"hashed": hashed_grad}


@pytest.fixture(scope="module")
def model(spark) -> MaskedModel:
    return train_masked_model(
        documents(spark, make_patterned_texts(300, 0), partitions=3),
        SMALL_TRAINING_CONFIG,
    )


@pytest.fixture
def weights():
    rng = np.random.default_rng(0)
    initial_weights = init_weights(
        np.ones((3, 4)),
        np.ones((2, NUM_PREFIX_CLASSES)),
        neighbours=2,
        width=3,
        hidden=5,
        seed=0,
    )
    return {
        name: rng.normal(size=param.shape) for name, param in initial_weights.items()
    }


def test_symbol_probabilities_sum_to_one(weights):
    contexts = np.tile([SYMBOLS[3], 12], (len(SYMBOLS), 1))
    assert np.exp(
        ForwardPass(weights, contexts, SYMBOLS).log_chances
    ).sum() == pytest.approx(1)


def test_gradients_match_finite_differences(weights):
    rng = np.random.default_rng(1)
    batch = rng.choice(SYMBOLS[-25:], size=(20, 2)), rng.choice(SYMBOLS[-25:], size=20)
    for name, grad in to_dense_gradients(ForwardPass(weights, *batch), weights).items():
        step = 1e-6 * rng.normal(size=grad.shape)
        plus, minus = (
            ForwardPass(weights | {name: weights[name] + delta}, *batch).log_chances
            for delta in (step, -step)
        )
        assert (minus.sum() - plus.sum()) / 2 == pytest.approx(
            (grad * step).sum(), rel=1e-4
        )


@pytest.mark.parametrize("shift", [-500, 500])
def test_probabilities_and_gradients_are_stable_for_extreme_logits(weights, shift):
    batch = np.tile([SYMBOLS[3], 12], (len(SYMBOLS), 1)), SYMBOLS
    shifted_weights = {
        name: param.astype(np.float32) for name, param in weights.items()
    }
    for name in ("group", "member", "beginning"):
        shifted_weights[name][..., -1, :] += shift
    baseline = ForwardPass(weights, *batch)
    shifted = ForwardPass(shifted_weights, *batch)
    assert shifted.log_chances == pytest.approx(baseline.log_chances, abs=1e-3)
    for expected, actual in zip(
        baseline.gradients().values(), shifted.gradients().values()
    ):
        assert actual == pytest.approx(expected, abs=1e-2)


def test_chunked_batch_matches_uneven_sub_batches(weights):
    rng = np.random.default_rng(2)
    contexts = rng.choice(SYMBOLS, size=(256, 2))
    targets = rng.choice(SYMBOLS, size=256)
    full_pass, *sub_passes = (
        ForwardPass(weights, contexts[span], targets[span])
        for span in np.s_[:, :100, 100:]
    )
    assert full_pass.log_chances == pytest.approx(
        np.concatenate([sub_pass.log_chances for sub_pass in sub_passes])
    )
    first_grads, second_grads = (
        to_dense_gradients(sub_pass, weights) for sub_pass in sub_passes
    )
    for name, grad in to_dense_gradients(full_pass, weights).items():
        np.testing.assert_allclose(
            grad, first_grads[name] + second_grads[name], atol=1e-9
        )


def test_score_sums_token_log_probs_given_bidirectional_context(spark, model):
    texts = ["open3 mid3 close3 open1", "mid7", *make_patterned_texts(2, 5)]
    symbols = {
        token: SMALL_TRAINING_CONFIG.endings + index
        for index, token in enumerate(model.vocabulary.frequent.to_pylist())
    }
    for text, row in zip(
        texts,
        collect_sorted(score_documents(documents(spark, texts, partitions=1), model)),
    ):
        padded = [64, 64, *map(symbols.get, text.split()), 64, 64]
        windows = (padded[start : start + 5] for start in range(len(padded) - 4))
        expected = sum(
            reference_log_prob(model.weights, window[:2] + window[3:], window[2])
            for window in windows
        )
        assert row["log_likelihood"] == pytest.approx(expected, abs=1e-3)
        assert row["pseudo_perplexity"] == pytest.approx(
            np.exp(-expected / row["n_tokens"]), rel=1e-3
        )


def test_held_out_text_has_lower_perplexity_than_shuffled_text_and_gibberish(
    spark, model
):
    (text,) = make_patterned_texts(1, 9)
    shuffled_text = " ".join(random.Random(0).sample(text.split(), 90))
    rows = collect_sorted(
        score_documents(
            documents(spark, [text, shuffled_text, "qzxv wvkj " * 20, None]), model
        )
    )
    fluent_ppl, shuffled_ppl, gibberish_ppl, null_ppl = (
        row["pseudo_perplexity"] for row in rows
    )
    assert fluent_ppl < 1.2 and 30 < shuffled_ppl < gibberish_ppl and null_ppl is None
    assert [row["n_rare_tokens"] for row in rows] == [0, 0, 40, 0]


def test_vocabulary_counts_across_partitions_and_breaks_ties_alphabetically(spark):
    docs_df = documents(spark, ["b b z", "a a z", "c c z"], partitions=3)
    vocabulary = train_masked_model(
        docs_df, TrainingConfig(groups=2, endings=2, epochs=0)
    ).vocabulary
    assert vocabulary.frequent.to_pylist() == ["z", "a"]
    assert vocabulary.encode(pa.array(["z a b", "c, b"]))["n_rare_tokens"].tolist() == [
        1,
        3,
    ]


def test_rare_tokens_follow_corpus_spelling_and_preserve_probability_mass(spark):
    syllables = ["ka", "lo", "mi", "ne"]
    rng = random.Random(0)
    text = "".join(
        rng.choice(syllables) + rng.choice([" ", ""]) for _ in range(200_000)
    )
    unigram_model = train_masked_model(
        documents(spark, [text]), TrainingConfig(groups=8, endings=64, epochs=0)
    )
    candidates = [
        "".join(parts)
        for length in range(1, 8)
        for parts in product(syllables, repeat=length)
    ]
    rows = collect_sorted(
        score_documents(
            documents(spark, ["kalomi", "klaomi", *candidates]), unigram_model
        )
    )
    typical_score, misspelled_score, *candidate_scores = (
        row["log_likelihood"] for row in rows
    )
    assert typical_score > misspelled_score + 10 and np.exp(
        candidate_scores
    ).sum() == pytest.approx(1, abs=0.05)


@pytest.mark.parametrize("at_hand", [0, 3, 100])
def test_rare_token_probability_matches_count_for_any_cache_size(
    spark, monkeypatch, at_hand
):
    monkeypatch.setattr(pseudo_likelihood, "_COUNTS_AT_HAND", at_hand)
    docs_df = documents(
        spark, ["ring", "sing", "king", "king king king sing", "a b " * 9]
    )
    config = TrainingConfig(groups=2, endings=2, epochs=0)
    # The suffix class has 7 of the 25 tokens, each of 4 symbols is smoothed by 0.5, and 1.5 is reserved for unseen tokens.
    ring, sing, king = np.log(7.5 / 27 * np.array([1, 2, 4]) / 8.5)
    for scores_df in (
        train_and_score(docs_df, config),
        score_documents(docs_df, train_masked_model(docs_df, config)),
    ):
        actual = [row["log_likelihood"] for row in collect_sorted(scores_df)]
        assert actual[:4] == pytest.approx(
            [ring, sing, king, 3 * king + sing], abs=1e-5
        )


def test_token_lookups_stay_separate_for_rows_with_duplicate_ids(spark, model):
    docs_df = documents(spark, ["qzx", "qzx", "wv kj wv", "mid1"])
    unique_ids_df, null_ids_df = (
        score_documents(df, model)
        for df in (docs_df, docs_df.selectExpr("bigint(null) doc_id", "text"))
    )
    expected = sorted(row.log_likelihood for row in unique_ids_df.collect())
    assert sorted(row.log_likelihood for row in null_ids_df.collect()) == pytest.approx(
        expected
    )


def test_trains_on_each_token_once_when_batch_size_varies_across_epochs(
    spark, monkeypatch
):
    docs_df = documents(
        spark,
        [
            " ".join(f"w{n}" for n in range(start, start + 5))
            for start in range(0, 50, 5)
        ],
    )
    batch_sizes, targets = iter([1, 2, 5]), []

    def reduce_on_driver(rows, summarise, merge, shards=None):
        return summarise(rows.toArrow().to_batches(shards and next(batch_sizes)))

    monkeypatch.setattr(pseudo_likelihood, "reduce_partitions", reduce_on_driver)
    monkeypatch.setattr(
        Trainer,
        "step",
        lambda self, contexts, batch_targets: targets.extend(batch_targets.tolist()),
    )
    train_masked_model(
        docs_df.union(docs_df.limit(2)), replace(SMALL_TRAINING_CONFIG, pool_tokens=8)
    )
    assert sorted(targets) == list(
        range(SMALL_TRAINING_CONFIG.endings, SMALL_TRAINING_CONFIG.endings + 50)
    )


def test_scores_are_independent_of_partitioning(spark):
    docs_df = documents(spark, make_patterned_texts(120, 3))
    config = replace(SMALL_TRAINING_CONFIG, groups=5, epochs=2, pool_tokens=700)
    scores = []
    for partitions in (1, 4, 16):
        with temporary_settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(3 * partitions)}
        ):
            rows = collect_sorted(
                train_and_score(docs_df.repartition(partitions), config)
            )
        scores.append([row["pseudo_perplexity"] for row in rows])
    assert scores[1:] == [pytest.approx(scores[0], rel=1e-6)] * 2


def test_context_distinguishes_rare_words_with_same_suffix(spark):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(["gold ring", "old king"], k=30)) for _ in range(100)
    ] + ["gold", "old"] * 200
    model = train_masked_model(
        documents(spark, texts), replace(SMALL_TRAINING_CONFIG, groups=2, endings=2)
    )
    docs_df = documents(spark, ["gold ring old king", "gold king old ring"])
    original, swapped = collect_sorted(score_documents(docs_df, model))
    assert (
        original["n_rare_tokens"] == 2
        and original["log_likelihood"] > swapped["log_likelihood"] + 5
    )


def test_train_and_score_matches_separate_training_and_scoring(spark, model):
    docs_df = documents(spark, make_patterned_texts(300, 0), partitions=3)
    actual, expected = (
        collect_sorted(df)
        for df in (
            train_and_score(docs_df, SMALL_TRAINING_CONFIG),
            score_documents(docs_df, model),
        )
    )
    assert actual == [pytest.approx(row, abs=1e-3) for row in expected]


def test_context_model_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")
    models = (
        train_masked_model(docs_df.where("doc_id < 800"), config)
        for config in (TrainingConfig(), TrainingConfig(epochs=0))
    )
    scores = (
        collect_sorted(score_documents(docs_df.where("doc_id >= 800"), model))
        for model in models
    )
    trained_ppl, unigram_ppl = (
        np.array([row["pseudo_perplexity"] for row in rows]) for rows in scores
    )
    assert (trained_ppl < unigram_ppl).mean() > 0.9
