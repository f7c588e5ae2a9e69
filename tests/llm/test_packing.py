import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from pacelake.llm import jobs
from pacelake.llm.inputs import read_table
from pacelake.llm.packing import (
    PackingConfig,
    assemble_sequences,
    hash_partition_into_pools,
    pack_documents,
    place_pieces,
)
from tests.builders import make_df, values
from tests.comparison import assert_same_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, make_prose


def assert_contiguous(spans: list[tuple[int, int, int]]) -> dict[int, int]:
    """Assert that each key's (start, length) spans are contiguous from 0 and return the total length per key."""
    totals = Counter()
    for key, start, length in sorted(spans):
        assert start == totals[key] and length > 0
        totals[key] += length
    return totals


@given(st.lists(st.integers(1, 70), max_size=40), st.integers(1, 20))
def test_packs_each_token_once_into_minimum_number_of_sequences(lengths, capacity):
    pieces = place_pieces(lengths, PackingConfig(capacity))
    assert assert_contiguous([piece[2:] for piece in pieces]) == dict(
        enumerate(lengths)
    )
    seq_lengths = assert_contiguous([(*piece[:2], piece[4]) for piece in pieces])
    assert max(seq_lengths.values(), default=0) <= capacity and len(seq_lengths) == -(
        -sum(lengths) // capacity
    )


def reference_pack(lengths: list[int], config: PackingConfig) -> list[tuple]:
    """Place pieces longest first, scanning for the lowest-cost sequence that fits, or else the one with the most space."""
    capacity = config.capacity
    num_sequences = -(-sum(lengths) // config.capacity)
    pending = [
        (min(capacity, n - start), doc, start)
        for doc, n in enumerate(lengths)
        for start in range(0, n, capacity)
    ]
    seq_lengths = [0] * num_sequences
    costs = [0.0] * num_sequences
    placements = []
    while pending:
        pending.sort(key=lambda piece: (-piece[0], *piece[1:]))
        length, doc, start = pending.pop(0)
        chunk_size = min(length, capacity - min(seq_lengths))
        _, best = min(
            (costs[i], i)
            for i in range(num_sequences)
            if seq_lengths[i] + chunk_size <= capacity
        )
        placements.append((best, seq_lengths[best], doc, start, chunk_size))
        seq_lengths[best], costs[best] = seq_lengths[best] + chunk_size, costs[
            best
        ] + config.cost(chunk_size)
        pending += [(length - chunk_size, doc, start + chunk_size)] * (
            chunk_size < length
        )
    return sorted(placements)


@given(
    st.lists(st.integers(1, 70), max_size=40),
    st.integers(5, 60),
    st.sampled_from([0, 0.125, 1]),
)
def test_heap_placement_matches_linear_scan(lengths, capacity, weight):
    assert place_pieces(lengths, PackingConfig(capacity, weight)) == reference_pack(
        lengths, PackingConfig(capacity, weight)
    )


def test_placement_prefers_lowest_cost_over_most_free_space():
    def get_sequence_ids(config: PackingConfig) -> list[int]:
        return [
            piece[0]
            for piece in sorted(
                place_pieces([9, 5, 5, 2], config), key=lambda piece: piece[2]
            )
        ]

    assert get_sequence_ids(PackingConfig(12, attention_weight=1)) == [0, 1, 1, 1]
    assert get_sequence_ids(PackingConfig(12, attention_weight=0)) == [0, 1, 1, 0]


def test_balances_costs_better_than_naive_concatenation():
    rng = random.Random(0)
    config = PackingConfig(spare=0.01)
    lengths = [min(900, int(rng.expovariate(1 / 200)) + 1) for _ in range(3000)]
    pieces = place_pieces(lengths, config)
    costs = np.bincount(
        [piece[0] for piece in pieces], [config.cost(piece[4]) for piece in pieces]
    )
    boundaries = np.union1d([0, *accumulate(lengths)], np.arange(0, sum(lengths), 2048))
    naive_costs = np.bincount(
        boundaries[:-1] // 2048, config.cost(np.diff(boundaries))
    )[:-1]
    assert (
        costs.std() < naive_costs.std() / 2
        and costs.max() < naive_costs.max()
        and len(pieces) == len(lengths)
    )


def test_sequences_preserve_document_token_ids(spark, encoder, plain_ids):
    texts = [*EDGE_CASE_TEXTS, *(make_prose(7 * seed, seed) for seed in range(60))]
    pieces_df = pack_documents(
        documents(spark, texts), encoder, PackingConfig(256), pool_bytes=20_000
    ).cache()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(pieces_df).collect()
    }
    ids_by_doc = defaultdict(list)
    for doc_id, _, sequence_id, offset, length in values(
        pieces_df, "doc_id", "start", "sequence_id", "offset", "length"
    ):
        ids_by_doc[doc_id] += sequences[sequence_id][offset : offset + length].tolist()
    assert list(ids_by_doc.values()) == list(map(plain_ids, texts))
    assert_same_rows(
        pack_documents(
            documents(spark, texts).repartition(5), encoder, PackingConfig(256), 20_000
        ),
        pieces_df,
    )


def test_skewed_duplicates_are_spread_across_pools_and_all_packed(
    spark, encoder, plain_ids
):
    rows = [
        *[(1, make_prose(30, 1))] * 501,
        *[(None, None)] * 3001,
        *((n, make_prose(30, n)) for n in range(2, 200)),
    ]
    docs_df = make_df(spark, "doc_id long, text string", rows)
    bytes_by_pool = Counter()
    for row in hash_partition_into_pools(docs_df, pool_bytes=5000)[0].collect():
        bytes_by_pool[row.pool] += row.copies * len(row.text.encode())
    assert max(bytes_by_pool.values()) < 2 * 5000 < bytes_by_pool.total() / 10

    pieces_df = pack_documents(docs_df, encoder, pool_bytes=5000).cache()
    token_counts = Counter()
    for row in pieces_df.collect():
        token_counts[row.doc_id] += row.length
    assert token_counts == {
        doc_id: count * len(plain_ids(text))
        for (doc_id, text), count in Counter(rows).items()
    }
    assert (
        max(
            assert_contiguous(
                values(pieces_df, "sequence_id", "offset", "length")
            ).values()
        )
        <= 2048
    )
    assert_same_rows(
        pack_documents(docs_df.repartition(5), encoder, pool_bytes=5000), pieces_df
    )


def test_packs_sample_documents_with_little_padding(spark, sample_dir, plain_ids):
    pieces = jobs.balanced_packing(spark, sample_dir).collect()
    ids_by_doc = {
        row.doc_id: plain_ids(row.text)
        for row in read_table(spark, sample_dir, "documents").collect()
    }
    for piece in pieces:
        ids = np.array(ids_by_doc[piece.doc_id], "<u4")
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(ids[piece.start :][: piece.length]),
            len(ids),
        )
    assert assert_contiguous([piece[:3] for piece in pieces]) == {
        doc_id: len(ids) for doc_id, ids in ids_by_doc.items()
    }
    seq_lengths = assert_contiguous(
        [(piece.sequence_id, piece.offset, piece.length) for piece in pieces]
    )
    assert max(
        seq_lengths.values()
    ) == 2048 and seq_lengths.total() > 0.995 * 2048 * len(seq_lengths)
