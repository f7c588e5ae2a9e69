import hashlib
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PySparkException

from pacelake.llm.feistel import FeistelPermutation
from pacelake.llm.packing import PackingConfig, assemble_sequences, pack_documents
from pacelake.llm.training_order import (
    ShardFormat,
    chunk_into_sequences,
    read_shards,
    write_shards,
)
from pacelake.session import temporary_settings
from tests.builders import make_df
from tests.llm.texts import EDGE_CASE_TEXTS, documents, make_prose

SMALL_SHARD_FORMAT = ShardFormat(
    sequence_length=32, sequences_per_shard=20, pad_id=65535
)
TEXTS = [*EDGE_CASE_TEXTS, *(make_prose(5 * seed, seed) for seed in range(25))]
SEQUENCES_SCHEMA = (
    "doc_ids array<long>, doc_offsets array<long>, n_tokens long, ids binary"
)


def reference_shuffle_index(index: int, size: int, key: str) -> int:
    """Permute one index with eight Feistel rounds (SplitMix64 round function), cycle-walking until it is in range."""
    half_bits = next(bits for bits in range(1, 33) if 4**bits >= size)
    round_keys = hashlib.shake_128(key.encode()).digest(64)
    while True:
        left, right = divmod(index, 2**half_bits)
        for start in range(0, 64, 8):
            bits = (
                (right ^ int.from_bytes(round_keys[start : start + 8], "little"))
                + 0x9E3779B97F4A7C15
            ) % 2**64
            bits = (bits ^ bits >> 30) * 0xBF58476D1CE4E5B9 % 2**64
            bits = (bits ^ bits >> 27) * 0x94D049BB133111EB % 2**64
            left, right = right, left ^ (bits ^ bits >> 31) % 2**half_bits
        if (index := right * 2**half_bits + left) < size:
            return index


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_matches_reference(size):
    permutation = FeistelPermutation(size, "key")
    indexes = np.arange(size)
    slots = permutation.forward(indexes)
    assert (
        sorted(slots) == list(indexes)
        and (permutation.backward(slots) == indexes).all()
    )
    assert slots.tolist() == [
        reference_shuffle_index(index, size, "key") for index in range(size)
    ]


def test_permutation_is_uncorrelated_and_depends_on_key():
    indexes = np.arange(10_000)
    slots_a, slots_b = (
        FeistelPermutation(len(indexes), key).forward(indexes) for key in "ab"
    )
    assert (
        np.abs(
            np.corrcoef([indexes, slots_a, slots_b, np.roll(slots_a, 1)]) - np.eye(4)
        ).max()
        < 0.04
    )
    large_perm = FeistelPermutation(10**13, "a")
    assert (
        large_perm.forward(indexes).max() > 9 * 10**12
        and (large_perm.backward(large_perm.forward(indexes)) == indexes).all()
    )


def test_sequences_span_arrow_batch_boundaries(spark, encoder, plain_ids):
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    ):
        rows = chunk_into_sequences(
            documents(spark, TEXTS, partitions=1), encoder, 32
        ).collect()
    actual = [
        (doc_id, token)
        for row in rows
        for doc_id, ids in zip(
            row.doc_ids,
            np.split(np.frombuffer(row.ids, "<u2"), row.doc_offsets[1:]),
            strict=True,
        )
        for token in ids
    ]
    assert actual == [
        (doc_id, token)
        for doc_id, text in enumerate(TEXTS)
        for token in plain_ids(text)
    ]
    assert {len(row.ids) for row in rows[:-1]} == {2 * 32}


def test_shards_store_sequences_in_permuted_order_and_reads_can_resume(
    spark, encoder, plain_ids, lake_dir
):
    sequences_df = chunk_into_sequences(
        documents(spark, TEXTS, partitions=1), encoder, 32
    )
    index_rows = (
        write_shards(sequences_df, lake_dir, "key", SMALL_SHARD_FORMAT)
        .orderBy("slot")
        .collect()
    )
    stored = np.array(list(read_shards(lake_dir)))
    unshuffled_ids = stored[
        [reference_shuffle_index(i, len(stored), "key") for i in range(len(stored))]
    ].ravel()
    assert unshuffled_ids[unshuffled_ids != SMALL_SHARD_FORMAT.pad_id].tolist() == sum(
        map(plain_ids, TEXTS), []
    )

    assert [row.slot for row in index_rows] == list(range(len(stored))) and index_rows[
        -1
    ].shard > 3
    for row in index_rows:
        shard = Path(lake_dir, f"shards/{row.shard:06d}.bin").read_bytes()
        assert (
            zlib.crc32(shard[row.byte_offset :][: SMALL_SHARD_FORMAT.stride])
            == row.crc32
            == zlib.crc32(stored[row.slot])
        )
    for step in (19, 20, 47, len(stored)):
        assert [seq.tolist() for seq in read_shards(lake_dir, step)] == stored[
            step:
        ].tolist()
    for rank in range(3):
        assert [seq.tolist() for seq in read_shards(lake_dir, 19, rank, 3)] == stored[
            19 + rank :: 3
        ].tolist()
    with pytest.raises(FileExistsError):
        write_shards(sequences_df, lake_dir, "another key", SMALL_SHARD_FORMAT)


def test_shard_bytes_are_independent_of_partitioning(
    spark, encoder, plain_ids, tmp_path
):
    rows = [*enumerate(TEXTS), *[(None, make_prose(20, 1))] * 50]
    outputs = []
    for partitions, input_rows in ((1, rows), (7, rows[::-1])):
        docs_df = make_df(spark, "doc_id long, text string", input_rows).repartition(
            partitions
        )
        with temporary_settings(
            spark, {"spark.sql.shuffle.partitions": str(partitions)}
        ):
            write_shards(
                chunk_into_sequences(docs_df, encoder, 32, pool_bytes=3000),
                f"{tmp_path}/{partitions}",
                "key",
                SMALL_SHARD_FORMAT,
            )
        outputs.append(
            [
                file.read_bytes()
                for file in sorted(tmp_path.glob(f"{partitions}/shards/*.bin"))
            ]
        )
    assert outputs[0] == outputs[1]
    ids = np.frombuffer(b"".join(outputs[0]), "<u2")
    assert Counter(ids[ids != SMALL_SHARD_FORMAT.pad_id].tolist()) == Counter(
        token for _, text in rows for token in plain_ids(text)
    )


def test_writes_packed_sequences_to_path_with_special_characters(
    spark, encoder, plain_ids, tmp_path
):
    output_dir = str(tmp_path / "größe 100%")
    packed_df = assemble_sequences(
        pack_documents(documents(spark, TEXTS), encoder, PackingConfig(32))
    ).repartition(3)
    write_shards(packed_df, output_dir, "key", SMALL_SHARD_FORMAT, passes=1)
    token_counts = Counter(np.concatenate(list(read_shards(output_dir))).tolist())
    assert token_counts.pop(SMALL_SHARD_FORMAT.pad_id) < 32 and token_counts == Counter(
        sum(map(plain_ids, TEXTS), [])
    )


def test_token_id_overflow_fails_and_write_can_be_retried(spark, lake_dir):
    sequences_df = make_df(
        spark,
        SEQUENCES_SCHEMA,
        [([1], [0], 1, np.array([70_000], "<u4").tobytes())] * 2 + [(None,) * 4],
    )
    with pytest.raises(PySparkException, match="too great"):
        write_shards(sequences_df, lake_dir, "key", SMALL_SHARD_FORMAT)
    assert not Path(lake_dir, "manifest.json").exists()
    write_shards(sequences_df, lake_dir, "key", ShardFormat(2, id_bytes=4))
    assert sorted(seq.tolist() for seq in read_shards(lake_dir)) == [
        [0, 0],
        [70_000, 0],
        [70_000, 0],
    ]
