import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pacelake.llm import decontamination, jobs
from pacelake.llm.cgk import Walks
from pacelake.llm.decontamination import (
    ItemIndex,
    ContaminationConfig,
    closest_passage,
    drop_contaminated,
    find_contamination,
)
from pacelake.llm.inputs import read_table
from tests.builders import make_df, values
from tests.llm.texts import documents, collect_sorted, make_prose, make_words

ITEMS_SCHEMA = "item_id long, text string"


def reference_closest_match(item: list, text: list) -> tuple[int, int]:
    row = [0] * (len(text) + 1)
    for i, item_token in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (item_token != text_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row), row.index(min(row))


def apply_random_edits(
    item: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    edited = list(item)
    for pos in sorted(rng.sample(range(len(item)), num_edits), reverse=True):
        edited[pos : pos + 1] = rng.choice([[], ["other"], ["other", edited[pos]]])
    return edited


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80),
    st.lists(st.integers(0, 4), max_size=90),
)
def test_bit_parallel_edit_distance_matches_dp_reference(item, text):
    assert closest_passage(item, text) == reference_closest_match(item, text)


def test_walk_count_increases_with_recall_and_edits():
    targets = (0.9, 40, 0), (0.6, 40, 8), (0.99, 40, 8)
    counts = [
        len(Walks.reaching(*target, np.random.default_rng(0))) for target in targets
    ]
    assert 1 == counts[0] < counts[1] < counts[2]


@pytest.mark.parametrize("lengths", [(1, 12), (12, 64), (64, 300)])
def test_finds_all_exact_copies_and_meets_target_recall_at_max_edits(lengths):
    rng = random.Random(1)
    items = [make_words(rng.randrange(*lengths), seed) for seed in range(150)]
    index = ItemIndex(
        list(range(len(items))), list(map(" ".join, items)), ContaminationConfig()
    )
    for edit_ratio, recall in ((0, 1), (0.2, 0.95)):
        padding = [
            make_words(rng.choice([0, 30]), 1000 + i) for i in range(len(items) + 1)
        ]
        texts = [
            padding[i]
            + apply_random_edits(item, int(edit_ratio * len(item)), rng)
            + padding[i + 1]
            for i, item in enumerate(items)
        ]
        results = index.matches(pa.array(map(" ".join, texts)))
        assert (
            np.mean(
                [
                    i in [match[0] for match in matches]
                    for i, matches in enumerate(results)
                ]
            )
            >= recall
        )
        for text, matches in list(zip(texts, results))[:40]:
            for item_id, edits, _ in matches:
                assert (
                    reference_closest_match(items[item_id], text)[0]
                    <= edits
                    <= 0.2 * len(items[item_id])
                )


def test_matches_agree_with_brute_force(spark):
    rng = random.Random(5)
    items = [make_words(rng.randrange(15, 40), seed) for seed in range(15)]
    texts = []
    for i in range(60):
        item = rng.choice(items)
        texts.append(
            make_words(20, 100 + i)
            + apply_random_edits(item, rng.randrange(len(item) // 3), rng)
            + make_words(9, 99)
        )
    distances = {
        (d, n): reference_closest_match(words, text)[0]
        for d, text in enumerate(texts)
        for n, words in enumerate(items)
    }
    expected = {
        (*pair, edits)
        for pair, edits in distances.items()
        if edits <= 0.2 * len(items[pair[1]])
    }

    benchmark = make_df(spark, ITEMS_SCHEMA, list(enumerate(map(" ".join, items))))
    rows = find_contamination(
        documents(spark, list(map(" ".join, texts))), benchmark
    ).collect()
    actual = {(row.doc_id, *match[:2]) for row in rows for match in row.matches}
    assert (
        actual <= expected
        and len(actual) >= 0.95 * len(expected)
        and 30 < len(expected) < len(texts)
    )


def test_prefilter_skips_spurious_key_collisions_without_losing_matches(monkeypatch):
    rng = random.Random(2)
    vocabulary = make_words(40, 0)
    items = [rng.choices(vocabulary, k=30) for _ in range(1000)]
    texts = [
        rng.choices(vocabulary, k=100) + apply_random_edits(item, 6, rng)
        for item in items[:10]
    ]
    index = ItemIndex(
        list(range(len(items))), list(map(" ".join, items)), ContaminationConfig()
    )
    calls = []
    monkeypatch.setattr(
        decontamination,
        "closest_passage",
        lambda *args: calls.append(1) or closest_passage(*args),
    )
    results = index.matches(pa.array(map(" ".join, texts)))
    assert 9 <= sum(map(len, results)) <= len(calls) < 100
    monkeypatch.setattr(
        index, "_may_hold", lambda slots, items, first, end: np.ones(len(items), bool)
    )
    assert (
        index.matches(pa.array(map(" ".join, texts))) == results and len(calls) > 1000
    )


def test_duplicate_and_similar_items_all_match_regardless_of_batch_size(monkeypatch):
    item = make_prose(30, 1)
    index = ItemIndex(
        list(range(3050)),
        [*[item] * 3000, *(f"{item} no{n}" for n in range(50))],
        ContaminationConfig(),
    )
    expected = [[(item_id, int(item_id >= 3000), 39) for item_id in range(3050)], []]
    texts = pa.array([f"{make_prose(9, 2)} {item}", make_prose(40, 3)])
    assert list(map(sorted, index.matches(texts))) == expected
    for name in ("_CANDIDATES_AT_ONCE", "_PAIRS_AT_ONCE"):
        monkeypatch.setattr(decontamination, name, 70)
    assert list(map(sorted, index.matches(texts))) == expected


def test_ignores_case_and_punctuation_and_rejects_partial_matches(spark):
    item = make_words(30, 1)
    texts = [
        f"{make_prose(100, 2)} {'!! '.join(item).upper()}",
        " ".join(item[:12] + ["other"] * 6 + item[18:]),
        " ".join(item[:12] + ["other"] * 7 + item[19:]),
        " ".join(item[:15]),
        " ".join(item[15:]),
    ]
    benchmark = make_df(
        spark, ITEMS_SCHEMA, [(9, " ".join(item)), (1, None), (2, "?!")]
    )
    rows = collect_sorted(
        find_contamination(documents(spark, texts, partitions=1), benchmark)
    )
    matches = [[tuple(match.values()) for match in row["matches"]] for row in rows]
    assert matches == [[(9, 0, 130)], [(9, 6, 30)], [], [], []]


def test_results_are_independent_of_block_size_and_empty_benchmark_matches_nothing(
    spark,
):
    first = make_prose(20, 1)
    second = make_prose(25, 2)
    docs = documents(spark, [f"{second} {first}", second, make_prose(50, 3)])
    benchmark = make_df(spark, ITEMS_SCHEMA, [(1, first), (None, second), (1, first)])
    for config in (ContaminationConfig(), ContaminationConfig(block_bytes=1)):
        assert values(
            find_contamination(docs, benchmark, config), "doc_id", "n_matches"
        ) == [(0, 3), (1, 1), (2, 0)]
        assert values(drop_contaminated(docs, benchmark, config), "doc_id") == [2]
    assert (
        values(find_contamination(docs, benchmark.limit(0)), "contaminated")
        == [False] * 3
    )


def test_index_is_built_on_executors_in_bounded_blocks(spark, monkeypatch):
    items = [make_prose(20, seed) for seed in range(12)]
    benchmark = make_df(spark, ITEMS_SCHEMA, list(enumerate(items)))
    config = ContaminationConfig(block_bytes=1000)
    original_init = ItemIndex.__init__
    driver_pid = os.getpid()

    def init_on_executor_only(*args) -> None:
        if os.getpid() == driver_pid:
            raise AssertionError("An index was built outside the executors.")
        original_init(*args)

    monkeypatch.setattr(ItemIndex, "__init__", init_on_executor_only)
    result = find_contamination(
        documents(spark, [" ".join(items), items[5], make_prose(50, 99)]),
        benchmark,
        config,
    )
    assert values(result, "doc_id", "n_matches") == [(0, 12), (1, 1), (2, 0)]
    for block in decontamination._build_index_blocks(benchmark, config):
        sizes = sorted(
            len(items[item_id])
            for item_id, *_ in block.index.matches(pa.array([" ".join(items)]))[0]
        )
        assert sum(sizes[:-1]) < config.block_bytes < sum(map(len, items))


def test_flags_exactly_the_sample_documents_containing_benchmark_items(
    spark, sample_dir
):
    def load_normalized_texts(table: str, id_col: str) -> dict[int, str]:
        rows = values(read_table(spark, sample_dir, table), id_col, "text")
        return {
            row_id: " ".join(re.findall(r"[^\W_]+", text.casefold()))
            for row_id, text in rows
        }

    items = load_normalized_texts("benchmark", "item_id").values()
    expected = [
        doc_id
        for doc_id, text in load_normalized_texts("documents", "doc_id").items()
        if any(item in text for item in items)
    ]
    result = jobs.benchmark_contamination(spark, sample_dir)
    assert expected and values(result.where("contaminated"), "doc_id") == expected
