"""Test manifests against an in-memory reference Merkle tree. All documents, including tampered ones, are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from pacelake.llm.hash_tree import (
    Node,
    copy_path,
    compute_root_from_proof,
    build_tree,
    iter_leaf_paths,
)
from pacelake.llm.merkle import HASHED_FIELDS, Manifest, build_manifest
from pacelake.llm.tasks import with_row_position
from pacelake.session import temporary_settings
from tests.builders import NO_BROADCAST, make_df, get_single_row, values
from tests.llm import plain_merkle
from tests.llm.texts import EDGE_CASE_TEXTS, make_prose

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
NO_BROADCAST_OR_COALESCE = NO_BROADCAST | {
    "spark.sql.adaptive.coalescePartitions.enabled": "false"
}

# Covers sizes around each power of 16, more sources than fit in one node, and names that sort differently in UTF-16.
SOURCE_SIZES = {
    None: 17,
    "": 1,
    "hot": 273,
    "full": 256,
    "one more": 257,
    "￿": 16,
    "😀": 2,
} | dict.fromkeys("abcdefghijk", 1)
ROWS = [
    (1000 * source_idx - 7 * i, source, "en", i, f"Text {i}")
    for source_idx, (source, size) in enumerate(SOURCE_SIZES.items())
    for i in range(size)
]


def to_docs(rows: list[tuple]) -> list[dict]:
    return [dict(zip(HASHED_FIELDS, row)) for row in rows]


def assert_valid_proofs(audit_df, rows: list[tuple]) -> None:
    actual = audit_df.collect()
    expected = (
        (doc["doc_id"], *digests, *("".join(left + right) for left, right in proof))
        for doc, *digests, proof in plain_merkle.manifest(to_docs(rows))
    )
    assert Counter(
        (row.doc_id, row.leaf, row.subroot, row.root, *row.siblings) for row in actual
    ) == Counter(expected)
    assert all(
        compute_root_from_proof(row.leaf, row.slots, row.siblings) == row.root
        for row in actual
    )


@pytest.mark.parametrize("block_levels", [1, 2, 3])
def test_proofs_and_version_roots_match_reference_for_any_block_size(
    spark, block_levels
):
    tampered = [
        (*row[:4], "forged") if index % 41 == 0 else row
        for index, row in enumerate(ROWS)
    ]
    with temporary_settings(spark, NO_BROADCAST_OR_COALESCE):
        manifest = build_manifest(
            make_df(spark, SCHEMA, ROWS[::-1]).repartition(block_levels),
            block_levels=block_levels,
        )
        audit_df = spark.createDataFrame(
            manifest.audit(make_df(spark, SCHEMA, tampered)).toArrow()
        )
    assert_valid_proofs(audit_df, ROWS)

    rows_by_leaf = {row.leaf: row for row in audit_df.collect()}
    for index, (doc, tampered_row) in enumerate(zip(to_docs(ROWS), tampered)):
        row = rows_by_leaf[plain_merkle.leaf(doc)]
        if index % 41:
            assert (
                row.verified and row.copied == [] and row.folded_root == manifest.root
            )
        else:
            rebuilt = plain_merkle.manifest(
                to_docs([*ROWS[:index], tampered_row, *ROWS[index + 1 :]])
            )
            assert (
                not row.verified and row.folded_root == row.copied[-1] == rebuilt[0][3]
            )
            assert len(row.copied) == len(row.slots) + 1


def test_copy_path_shares_all_unchanged_nodes():
    def collect_node_ids(node: Node) -> set[int]:
        return {id(node)}.union(*map(collect_node_ids, node.children))

    digests = [plain_merkle.digest(str(i)) for i in range(600)]
    base_tree = build_tree(digests)
    path, _ = list(iter_leaf_paths(base_tree))[300]
    copies = copy_path(Node(plain_merkle.digest("changed")), path)
    assert (
        collect_node_ids(copies[-1]) - collect_node_ids(base_tree)
        == set(map(id, copies))
        and len(copies) == 4
    )
    assert copies[-1] == build_tree([*digests[:300], copies[0].digest, *digests[301:]])
    assert base_tree == build_tree(digests)


def test_stored_manifest_detects_changed_missing_and_added_documents(spark, tmp_path):
    rows = [(doc_id, "web", "en", 1, "a") for doc_id in range(4)]
    build_manifest(make_df(spark, SCHEMA, rows), str(tmp_path / "manifest"))
    manifest = Manifest(spark, str(tmp_path / "manifest"))
    changed_rows = [(1, "books", "en", 1, "a"), (2, "web", "en", 1, None)]
    modified_df = make_df(
        spark, SCHEMA, [rows[0], rows[0], *changed_rows, (9, *rows[0][1:])]
    )
    audit_df = manifest.audit(modified_df).selectExpr(
        "doc_id", "verified", "folded_root IS NULL AS missing"
    )
    actual = values(audit_df, *audit_df.columns)
    assert actual == [
        (0, True, False),
        (1, False, False),
        (2, False, False),
        (3, False, True),
    ]
    assert values(manifest.unlisted(modified_df), "doc_id") == [1, 2, 9]


def test_handles_nulls_long_texts_duplicates_and_conflicting_columns(spark):
    rows = [
        (doc_id, None, None, None, text)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, make_prose(300_000, 1)])
    ]
    rows += [
        (None, "web", "en", 1, "a"),
        (None, "web", "en", 1, "b"),
        (None,) * 5,
        *[(5, "web", "en", 1, "a")] * 40,
    ]
    conflicting_cols = dict.fromkeys(
        ["tree", "digest", "position", "width", "block", "leaf", "root", "_row"],
        F.lit("theirs"),
    )
    docs = make_df(spark, SCHEMA, rows).withColumns(conflicting_cols)
    audit_df = spark.createDataFrame(
        build_manifest(docs, block_levels=1).audit(docs).toArrow()
    )
    assert_valid_proofs(audit_df, rows)
    assert all(values(audit_df, "verified"))


def test_single_leaf_is_root_and_empty_input_has_no_root(spark):
    docs = make_df(spark, "doc_id long, text string", [(1, "a")])
    row = get_single_row(build_manifest(docs).audit(docs))
    assert (
        row["root"]
        == row["subroot"]
        == row["folded_root"]
        == plain_merkle.leaf({"doc_id": 1, "text": "a"})
    )
    assert row["siblings"] == []
    empty_manifest = build_manifest(docs.limit(0))
    assert empty_manifest.root is None and empty_manifest.audit(docs).isEmpty()


def test_duplicate_rows_of_hot_key_get_consecutive_positions_across_partitions(spark):
    with temporary_settings(spark, NO_BROADCAST_OR_COALESCE):
        df = with_row_position(
            spark.range(500).selectExpr("'hot' AS key", "id DIV 400 AS value"),
            "key",
            ["value"],
        )
        assert values(df, "position", "value", "width") == [
            (i, i // 400, 500) for i in range(500)
        ]
