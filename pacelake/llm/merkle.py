"""Merkle manifest for a dataset: one root hash covering every document, with inclusion proofs and tamper detection.

Each source has a tree over its documents in id order, and a top-level tree combines the sources' subroots. Trees are
split into aligned blocks of a few levels, so a task holds only one block regardless of source size. The block roots
become the entries of the next tier. A top-down pass then gives each block its path to the root, which is all a task
needs to build proofs for its leaves and recompute the root for modified ones.
"""

import json
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from pacelake.llm.components import salt_column
from pacelake.llm.hash_tree import (
    FAN_OUT,
    Node,
    Step,
    copy_path,
    build_tree,
    iter_leaf_paths,
)
from pacelake.llm.tasks import with_row_position, stored
from pacelake.session import new_work_dir
from pacelake.sources.folders import Folder

HASHED_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_METADATA_FILE = "manifest.json"
_BLOCK_KEYS = ["tree", "block"]
_PROOF_SCHEMA = "slots array<int>, siblings array<string>"
_SLOTS = pa.list_(pa.int32())
_DIGESTS = pa.list_(pa.string())


def leaf_digest(fields: Sequence[str] = HASHED_FIELDS) -> Column:
    """Return the SHA-256 of a row's `fields`, each encoded as `<byte length>:<text>`, or as `-` if null."""
    string_cols = (F.col(name).cast("string") for name in fields)
    encoded_cols = (
        F.coalesce(
            F.concat(F.octet_length(col).cast("string"), F.lit(":"), col), F.lit("-")
        )
        for col in string_cols
    )
    return F.sha2(F.concat(*encoded_cols), 256)


def build_manifest(
    docs: DataFrame,
    folder: str | None = None,
    fields: Sequence[str] = HASHED_FIELDS,
    block_levels: int = 3,
) -> "Manifest":
    """Build a manifest of `docs` in a new `folder`, which defaults to one under the shared work directory.

    Texts are hashed in full, byte for byte, within their input partition, so only digests are shuffled. Null and empty
    values hash differently, and missing fields are treated as null. Null sources and ids sort first. Every row becomes
    a leaf, including duplicates; rows with the same id are ordered by digest. Extra columns are ignored, and empty
    input produces a manifest with no leaves or root. Digests do not depend on `block_levels` or on partitioning.
    """
    spark = docs.sparkSession
    manifest_dir = Folder(spark, folder or new_work_dir(spark))
    docs = _add_missing_columns(docs, [*fields, "source"])
    # The tree key preserves the sort order of `source` and is never null.
    tree_key = F.coalesce(
        F.concat(F.lit(b"+"), F.col("source").cast("string").cast("binary")), F.lit(b"")
    )
    hashed_df = docs.select(
        tree_key.alias("tree"), "doc_id", leaf_digest(fields).alias("digest")
    )
    leaves_df = stored(
        with_row_position(hashed_df, "tree", ["doc_id", "digest"]),
        (manifest_dir / "leaves").path,
    )

    source_tiers, subroots_df = _build_tiers(leaves_df, block_levels)
    top_entries_df = subroots_df.select(
        F.col("tree").alias("source"), F.lit(b"").alias("tree"), "digest"
    )
    sources_df = stored(with_row_position(top_entries_df, "tree", ["source"]))
    top_tiers, root_df = _build_tiers(sources_df, block_levels)

    empty_path_df = root_df.selectExpr(
        "tree", "tier", "array()::array<int> slots", "array()::array<string> siblings"
    )
    source_paths_df = _build_entry_paths(
        sources_df,
        _propagate_paths_down(top_tiers, empty_path_df, block_levels),
        block_levels,
        ["source"],
    )
    subroot_paths_df = subroots_df.join(
        source_paths_df.withColumnRenamed("source", "tree"), "tree"
    )
    block_paths_df = _propagate_paths_down(
        source_tiers, stored(subroot_paths_df), block_levels
    )
    stored(
        block_paths_df.join(
            subroots_df.selectExpr("tree", "digest AS subroot"), "tree"
        ),
        (manifest_dir / "blocks").path,
    )

    root_digest = next((row.digest for row in root_df.collect()), None)
    manifest_dir.publish(
        _METADATA_FILE,
        json.dumps(
            {"root": root_digest, "fields": list(fields), "block_levels": block_levels}
        ),
    )
    return Manifest(spark, manifest_dir.path)


class Manifest:
    """A manifest loaded from a folder written by `build_manifest`. `root` is the digest that a publisher signs."""

    def __init__(self, spark: SparkSession, folder: str):
        manifest_dir = Folder(spark, folder)
        metadata = json.loads(manifest_dir.read(_METADATA_FILE))
        self.root: str | None = metadata["root"]
        self._fields = metadata["fields"]
        self._levels = metadata["block_levels"]
        self._leaves, self._blocks = (
            spark.read.parquet((manifest_dir / name).path)
            for name in ("leaves", "blocks")
        )

    def audit(self, docs: DataFrame) -> DataFrame:
        """Verify a copy of the dataset against the manifest, returning one row per leaf.

        `doc_id`, `leaf`, `subroot`, `root` and the inclusion proof (`slots` and `siblings` per level) come from the
        manifest. Each modified document gets its own tree version by path copying: `copied` lists the new nodes from
        the leaf up, and `folded_root` is the recomputed root. An intact document copies no nodes and is `verified`.

        A leaf is intact if any row of `docs` has its digest, so duplicates in `docs` count once. Otherwise it is
        replaced by the smallest digest with the same id (null-safe) that is not in the manifest. If there is none, the
        document is missing and `folded_root` is null. Use `unlisted` to find rows that match no leaf.
        """
        digests_df = self._digests(docs)
        join_key = F.struct("doc_id").alias("key")
        levels = self._levels
        root = self.root
        changed_df = (
            self._unlisted(digests_df)
            .groupBy(join_key)
            .agg(F.min("digest").alias("changed"))
        )
        # Salt the join key so that duplicates of a leaf do not all land in one task.
        leaves_df = self._leaves.withColumn(
            "share", salt_column(self._leaves, "position")
        )
        salted_keys_df = leaves_df.select(join_key, "digest", "share").distinct()
        intact_df = digests_df.selectExpr("digest", "digest intact")
        lookup_df = salted_keys_df.join(intact_df, "digest", "left").join(
            changed_df, "key", "left"
        )
        compared_df = leaves_df.join(
            lookup_df.selectExpr("digest", "share", "nvl(intact, changed) found"),
            ["digest", "share"],
        )

        def audit_block(entries: pa.Table, block_path: pa.Table) -> pa.Table:
            return _audit_block(entries.sort_by("position"), block_path, levels)

        id_type = leaves_df.schema["doc_id"].dataType.simpleString()
        schema = f"doc_id {id_type}, leaf string, subroot string, {_PROOF_SCHEMA}, copied array<string>, folded_root string"
        audited_df = (
            _group_by_block(compared_df, levels)
            .cogroup(self._blocks.groupBy(*_BLOCK_KEYS))
            .applyInArrow(audit_block, schema)
        )
        is_verified = F.col("folded_root").eqNullSafe(root)
        return audited_df.withColumns(
            {"root": F.lit(root).cast("string"), "verified": is_verified}
        )

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return the `doc_id` and `digest` of each distinct row in `docs` that was added or modified."""
        return self._unlisted(self._digests(docs)).select("doc_id", "digest")

    def _digests(self, docs: DataFrame) -> DataFrame:
        hashed_df = _add_missing_columns(docs, self._fields).select(
            "doc_id", leaf_digest(self._fields).alias("digest")
        )
        return stored(hashed_df.distinct())

    def _unlisted(self, digests_df: DataFrame) -> DataFrame:
        return digests_df.join(
            self._leaves.select("digest").distinct(), "digest", "left_anti"
        )


def _add_missing_columns(docs: DataFrame, fields: Sequence[str]) -> DataFrame:
    return docs.withColumns(
        {name: F.lit(None) for name in fields if name not in docs.columns}
    )


def _group_by_block(entries_df: DataFrame, levels: int) -> GroupedData:
    return entries_df.withColumn(
        "block", F.expr(f"position DIV {FAN_OUT**levels:d}")
    ).groupBy(*_BLOCK_KEYS)


def _build_block_tree(entries: pa.Table, levels: int) -> Node:
    """Build a block's subtree. A tree's only block stops at a single node; others use all `levels`, even if partial."""
    is_only_block = entries["width"][0].as_py() == len(entries)
    return build_tree(entries["digest"].to_pylist(), 0 if is_only_block else levels)


def _steps(block_path: pa.Table) -> list[Step]:
    return list(
        map(
            Step.parse,
            block_path["slots"][0].as_py(),
            block_path["siblings"][0].as_py(),
        )
    )


def _proof_columns(
    proofs: Sequence[tuple[list[Step], list[str]]],
) -> dict[str, pa.Array]:
    slots = [[step.slot for step in steps] for steps, _ in proofs]
    return {
        "slots": pa.array(slots, _SLOTS),
        "siblings": pa.array([siblings for _, siblings in proofs], _DIGESTS),
    }


def _build_tiers(
    entries_df: DataFrame, levels: int
) -> tuple[list[DataFrame], DataFrame]:
    """Build trees bottom-up. Return each tier's entries, lowest first, and each tree's root with its final `tier`."""
    block_size = FAN_OUT**levels

    def hash_block(block: pa.Table) -> pa.Table:
        digest = _build_block_tree(block.sort_by("position"), levels).digest
        width = block["width"][0].as_py()
        key_columns = {"tree": block["tree"][:1], "position": block["block"][:1]}
        return pa.table(
            key_columns | {"width": [-(-width // block_size)], "digest": [digest]}
        )

    max_width = entries_df.agg(F.max("width")).first()[0] or 1
    tiers, root_dfs = [], []
    while not tiers or block_size ** len(tiers) < max_width:
        schema = "tree binary, position long, width long, digest string"
        block_roots_df = stored(
            _group_by_block(entries_df, levels).applyInArrow(hash_block, schema)
        )
        root_dfs.append(
            block_roots_df.where("width = 1").select(
                "tree", "digest", F.lit(len(tiers)).alias("tier")
            )
        )
        tiers.append(entries_df)
        entries_df = block_roots_df.where("width > 1")
    return tiers, reduce(DataFrame.union, root_dfs)


def _propagate_paths_down(
    tiers: Sequence[DataFrame], root_paths_df: DataFrame, levels: int
) -> DataFrame:
    """Return the path from each lowest-tier block to the manifest root, given the path from each tree's root."""
    root_blocks_df = root_paths_df.selectExpr(
        "tree", "0L AS block", "slots", "siblings", "tier"
    )
    root_blocks_by_tier = [
        root_blocks_df.where(F.col("tier") == tier).drop("tier")
        for tier in range(len(tiers))
    ]
    block_paths_df = root_blocks_by_tier.pop()
    for entries_df in reversed(tiers[1:]):
        block_paths_df = root_blocks_by_tier.pop().union(
            _build_entry_paths(entries_df, block_paths_df, levels, ["tree", "position"])
        )
    return block_paths_df


def _build_entry_paths(
    entries_df: DataFrame, block_paths_df: DataFrame, levels: int, keys: list[str]
) -> DataFrame:
    """Return each entry's `keys` and full path: the path within its block, followed by the block's path to the root."""

    def extend_paths(block: pa.Table, block_path: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        proofs = list(
            iter_leaf_paths(_build_block_tree(block, levels), _steps(block_path))
        )
        return pa.table({name: block[name] for name in keys} | _proof_columns(proofs))

    schema = f"{entries_df.select(keys).schema.toNullable().toDDL()}, {_PROOF_SCHEMA}"
    return (
        _group_by_block(entries_df, levels)
        .cogroup(block_paths_df.groupBy(*_BLOCK_KEYS))
        .applyInArrow(extend_paths, schema)
    )


def _audit_block(entries: pa.Table, block_path: pa.Table, levels: int) -> pa.Table:
    base_tree = _build_block_tree(entries, levels)
    steps_to_root = _steps(block_path)
    proofs = list(iter_leaf_paths(base_tree, steps_to_root))
    # All intact leaves in a block share the unmodified tree, so compute its root only once.
    base_root = copy_path(base_tree, steps_to_root)[-1].digest
    copied_paths, computed_roots = [], []
    for expected_digest, actual_digest, (steps, _) in zip(
        entries["digest"].to_pylist(), entries["found"].to_pylist(), proofs
    ):
        copied_path = (
            []
            if actual_digest in (expected_digest, None)
            else [node.digest for node in copy_path(Node(actual_digest), steps)]
        )
        copied_paths.append(copied_path)
        computed_roots.append(
            copied_path[-1] if copied_path else actual_digest and base_root
        )
    subroots = pa.repeat(block_path["subroot"][0], len(entries))
    manifest_columns = {
        "doc_id": entries["doc_id"],
        "leaf": entries["digest"],
        "subroot": subroots,
    }
    audit_columns = {
        "copied": pa.array(copied_paths, _DIGESTS),
        "folded_root": pa.array(computed_roots, pa.string()),
    }
    return pa.table(manifest_columns | _proof_columns(proofs) | audit_columns)
