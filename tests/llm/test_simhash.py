import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pacelake.llm.inputs import read_table
from pacelake.llm.simhash import (
    find_hamming_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
)
from pacelake.session import temporary_settings
from tests.builders import NO_BROADCAST, make_df, values
from tests.llm.texts import EDGE_CASE_TEXTS, documents, make_prose, make_words

ALL_BITS = (1 << 64) - 1


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def reference_groups(texts: dict[int, str | None]) -> list[tuple[int, str, int]]:
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    components = {doc_id: {doc_id} for doc_id in fingerprints}
    for left_id, right_id in combinations(fingerprints, 2):
        if (fingerprints[left_id] ^ fingerprints[right_id]).bit_count() <= 2:
            merged = components[left_id] | components[right_id]
            components |= dict.fromkeys(merged, merged)
    return [
        (doc_id, f"{fingerprints[doc_id]:016x}", min(components[doc_id]))
        for doc_id in sorted(fingerprints)
    ]


def test_groups_match_brute_force_pairwise_comparison(spark, data_dir):
    words, versions = make_words(500, 1), []
    for step in range(40):
        words[12 * step] = "changed"
        versions.append(" ".join(words))
    sample_texts = values(read_table(spark, data_dir / "sf0.001", "documents"), "text")
    texts = [*EDGE_CASE_TEXTS, *versions[::-1], "a b c d", "A B\nC D", *sample_texts]
    expected = reference_groups(dict(enumerate(texts)))
    assert len({row[2] for row in expected}) < len({row[1] for row in expected}) - 10
    assert (
        values(
            near_duplicate_groups(documents(spark, texts)),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == expected
    )


@pytest.mark.parametrize(
    ("max_bits", "segment_bits"), [(1, 2), (2, 2), (2, 4), (3, 8), (5, 16)]
)
def test_grid_join_finds_exactly_the_pairs_within_hamming_distance(
    spark, max_bits, segment_bits
):
    rng = random.Random(max_bits)
    centres = [
        0,
        ALL_BITS,
        1 << 63,
        ALL_BITS // 3,
        *(rng.getrandbits(64) for _ in range(6)),
    ]
    bit_positions = [0, 1, 2, 3, 30, 31, 32, 61, 62, 63]
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(bit_positions, rng.randrange(5)))
        for centre in centres * 40
    }
    signed = sorted(bits - (bits >> 63 << 64) for bits in fingerprints)
    fingerprints_df = make_df(
        spark, "fingerprint long", [(bits,) for bits in [*signed, *signed, None]]
    )
    expected = [
        pair
        for pair in combinations(signed, 2)
        if ((pair[0] ^ pair[1]) & ALL_BITS).bit_count() <= max_bits
    ]
    assert (
        values(
            find_hamming_pairs(fingerprints_df, max_bits, segment_bits), "low", "high"
        )
        == expected
    )


def test_skewed_duplicates_are_spread_across_partitions(spark):
    docs_df = make_df(
        spark, "doc_id long, text string", [*[(None, "a b c d")] * 4000, (7, "A B C D")]
    )
    with temporary_settings(
        spark, NO_BROADCAST | {"spark.sql.adaptive.enabled": "false"}
    ):
        rows = (
            near_duplicate_groups(docs_df)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert [row.component_id for row in rows] == [7] * 4001
    assert max(Counter(row.task for row in rows).values()) < 2400


def test_deduplication_keeps_one_row_per_group(spark):
    text_a, text_b, text_c, text_d = (make_prose(80, seed) for seed in range(4))
    rows = [
        (None, text_a),
        (5, text_a),
        (3, text_a.title()),
        (7, text_b),
        (7, text_b),
        (7, text_c),
    ]
    rows += [(None, text_d)] * 2 + [(doc_id, text_b) for doc_id in range(100, 2100)]
    deduplicated_df = drop_near_duplicates(
        make_df(spark, "doc_id long, text string", rows)
    )
    assert sorted(map(tuple, deduplicated_df.collect()), key=str) == sorted(
        [rows[2], rows[3], rows[5], rows[6]], key=str
    )
