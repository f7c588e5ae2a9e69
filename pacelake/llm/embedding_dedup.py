"""Near-duplicate detection for embeddings, using LSH collision counting and exact cosine verification.

A window on a sorted projection contains a fixed fraction of all vectors, so counting collisions across a whole label
would take quadratic time. Large labels are therefore partitioned into cells by random hyperplanes, once per hash table
(the `cutting` column), and collisions are counted within each cell. The number of hash tables and the collision
threshold are both calibrated, so the target recall holds at any scale.

Candidate pairs are never shuffled. Identical vectors are deduplicated before the search, and each task emits only a
link count and a local connected-component representative per vector.

Hyperplanes rarely separate near duplicates, so a large cluster produces oversized (`crowded`) cells. The vectors close
to the pivot of such a cell form a dense core: by the triangle inequality, they are all linked to each other. Those
links are derived from the core's size, and only pairs with vectors outside the core are searched.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacelake.llm.collisions import CosineLshSearch
from pacelake.llm.components import connected_components, salt_column, with_min_per_key
from pacelake.llm.tasks import Batches, stored, materialize_sequentially
from pacelake.operators.joins import join_dimension

_GROUP_KEYS = ["label", "dimensions"]
_CELL_KEYS = [*_GROUP_KEYS, "cutting", "cell"]

# Limit the hash tables per shuffle to bound the number of vector copies on executor disks.
_HASH_TABLES_PER_PASS = 2


def cluster_embeddings(
    vectors: DataFrame,
    search: CosineLshSearch = CosineLshSearch(),
    tile_rows: int = 2048,
) -> DataFrame:
    """Cluster near-duplicate embeddings, returning `vec_id`, `n_links`, `component_id` and `kept` for each row.

    `component_id` is the smallest id in the row's connected component. Rows are linked if they share a `label` and the
    search finds that the cosine similarity of their `embedding`s meets the threshold; pairs below it are never linked.
    A cell with more than `tile_rows` distinct vectors, such as a large near-duplicate cluster, is searched in full in
    tiles of bounded size. Runtime scales with cluster size if the cluster lies within half the threshold angle of one
    of its members, and with the number of links otherwise.

    A row has no links if its label is null, or if its vector is null, empty or zero or has a null or non-finite
    element. Vectors of different lengths are never linked. Every input row produces an output row, and duplicate rows
    link to each other. A row with a null id joins its component, but never provides the `component_id` and is not kept.
    Other columns are ignored, and empty input returns an empty result. The result is independent of partitioning.
    """
    if not 0 < tile_rows <= 8192:
        raise ValueError("tile_rows must lie between 1 and 8192.")
    keyed = _with_dedup_key(vectors)
    # Row ids salt the duplicates of a vector and serve as node ids for distinct ones. Materializing keeps them stable.
    row_id = F.monotonically_increasing_id()
    rows = stored(
        keyed.select("vec_id", "key", salt_column(vectors, row_id).alias("salt"))
    )
    grouped = keyed.where("key IS NOT NULL").groupBy("key", *_GROUP_KEYS, "embedding")
    deduplicated = grouped.agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    distinct_vectors = stored(deduplicated.withColumn("node", row_id))

    edges = _find_local_edges(distinct_vectors, search, tile_rows)
    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(edges.select("node", "reaches"))
    nodes = distinct_vectors.join(degrees, "node", "left").join(roots, "node", "left")
    nodes = nodes.selectExpr(
        "key",
        "first_id",
        "nvl(root, node) AS root",
        "nvl(links, 0) + copies - 1 AS n_links",
    )
    salted_nodes = (
        rows.select("key", "salt")
        .distinct()
        .join(with_min_per_key(nodes, "root", "first_id"), "key")
    )

    component_id = F.when(F.col("key").isNull(), F.col("vec_id")).otherwise(
        F.col("least")
    )
    return rows.join(salted_nodes, ["key", "salt"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )


def _with_dedup_key(vectors: DataFrame) -> DataFrame:
    """Add a 128-bit hash of the label and embedding as `key`, or null for rows that cannot be linked."""
    is_finite = F.forall(
        "embedding",
        lambda value: F.coalesce(F.abs(value.cast("double")) < np.inf, F.lit(False)),
    )
    can_link = (
        F.col("label").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    hashes = (
        F.xxhash64(F.lit(field), "label", "embedding").alias(field)
        for field in ("high", "low")
    )
    key = F.when(can_link, F.struct(*hashes)).alias("key")
    return vectors.select(
        "vec_id", "label", "embedding", F.size("embedding").alias("dimensions"), key
    )


def _compute_group_stats(distinct_vectors: DataFrame) -> DataFrame:
    """Compute each group's `size` and pairwise `mean_cosine`, which is the squared norm of its mean unit vector."""
    norm = F.aggregate("embedding", F.lit(0.0), lambda acc, value: F.hypot(acc, value))
    exploded = distinct_vectors.withColumn("norm", norm).select(
        *_GROUP_KEYS, "norm", F.posexplode("embedding").alias("axis", "value")
    )
    axis_means = exploded.groupBy(*_GROUP_KEYS, "axis").agg(
        F.count("*").alias("size"), F.expr("avg(value / norm) AS mean")
    )
    return axis_means.groupBy(*_GROUP_KEYS).agg(
        F.max("size").alias("size"), F.expr("sum(mean * mean) AS mean_cosine")
    )


def _to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix.

    Each row is scaled by a power of two, which prevents overflow without changing cosine similarity.
    """
    values = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1))[1][:, None])


def _assign_cells(distinct_vectors: DataFrame, search: CosineLshSearch) -> DataFrame:
    """Add a `cells` array with the vector's cell (LSH bucket) in each hash table of its group."""
    vectors = distinct_vectors.select(
        *_GROUP_KEYS, "node", "copies", "embedding", F.col("key.low").alias("hash")
    )
    columns = vectors.columns

    def add_cells(batches: Batches) -> Batches:
        for batch in batches:
            row_stats = list(
                zip(batch["size"].to_pylist(), batch["mean_cosine"].to_pylist())
            )
            planes_by_stats = {stats: search.planes(*stats) for stats in set(row_stats)}
            row_params = np.column_stack(
                [
                    batch["dimensions"].to_numpy(),
                    [planes_by_stats[stats] for stats in row_stats],
                ]
            )
            for params in np.unique(row_params, axis=0):
                subset = batch.filter((row_params == params).all(axis=1)).select(
                    columns
                )
                cells = search.cells(
                    _to_scaled_matrix(subset["embedding"]), int(params[1])
                )
                offsets = pa.array(
                    np.arange(len(subset) + 1) * cells.shape[1], pa.int32()
                )
                yield subset.append_column(
                    "cells", pa.ListArray.from_arrays(offsets, cells.ravel())
                )

    # Round so that floating-point summation order does not change the LSH parameters.
    group_stats = stored(
        _compute_group_stats(distinct_vectors).withColumn(
            "mean_cosine", F.round("mean_cosine", 2)
        )
    )
    return join_dimension(vectors, group_stats, _GROUP_KEYS).mapInArrow(
        add_cells, f"{vectors.schema.toDDL()}, cells array<long>"
    )


def _find_local_edges(
    distinct_vectors: DataFrame, search: CosineLshSearch, tile_rows: int
) -> DataFrame:
    """Return a row per linked `node` in each tile or core, with its `links` count and representative (`reaches`)."""
    assigned = stored(_assign_cells(distinct_vectors, search))
    pivot_aggs = F.min_by("node", "hash").alias("pivot"), F.min("hash").alias(
        "pivot_hash"
    )
    cell_sizes = (
        _explode_cells(assigned)
        .groupBy(*_CELL_KEYS)
        .agg(F.count("*").alias("size"), *pivot_aggs)
    )
    crowded = stored(cell_sizes.where(F.col("size") > tile_rows))
    if crowded.isEmpty():
        cores = None
        tiles = _explode_cells(assigned).withColumns(
            dict.fromkeys(["low", "high", "part"], F.lit(0))
            | {"core": _singleton_core()}
        )
    else:
        cores = stored(_find_dense_cores(assigned, crowded, search))
        tiles = _tiles(
            _explode_cells(
                stored(join_dimension(assigned, cores.drop("copies"), ["node"]))
            ),
            crowded,
            tile_rows,
        )
    tiles = tiles.select(
        *_CELL_KEYS,
        "low",
        "high",
        "part",
        "node",
        "core",
        "copies",
        "cells",
        "embedding",
    )

    def search_tile(rows: pa.Table) -> pa.Table:
        return _find_tile_edges(rows, search)

    num_tables = assigned.agg(F.max(F.size("cells"))).first()[0] or 1
    tile_edges = materialize_sequentially(
        tiles.where(F.col("cutting").between(start, start + _HASH_TABLES_PER_PASS - 1))
        .groupBy(*_CELL_KEYS, "low", "high")
        .applyInArrow(search_tile, "node long, links long, reaches long")
        for start in range(0, num_tables, _HASH_TABLES_PER_PASS)
    )
    return tile_edges if cores is None else tile_edges.union(_build_core_edges(cores))


def _explode_cells(assigned: DataFrame) -> DataFrame:
    return assigned.select("*", F.posexplode("cells").alias("cutting", "cell"))


def _singleton_core() -> Column:
    """Return a `core` id that is unique to the node."""
    return -1 - F.col("node")


def _find_dense_cores(
    assigned: DataFrame, crowded: DataFrame, search: CosineLshSearch
) -> DataFrame:
    """Return each `node` near the pivot of one of its oversized cells, with its `copies` and that pivot as `core`.

    A cell's pivot is its member with the smallest hash, and each node picks the nearby pivot with the smallest hash.
    A cluster therefore converges on one pivot, even if every hash table splits it.
    """
    vectors = assigned.selectExpr("node AS pivot", "embedding AS pivot_embedding")
    pivots = stored(crowded.drop("size").join(vectors, "pivot"))
    output_columns = ["node", "copies", "pivot", "pivot_hash"]

    def filter_near_pivot(batches: Batches) -> Batches:
        for batch in batches:
            for dimensions in batch["dimensions"].unique():
                subset = batch.filter(pc.equal(batch["dimensions"], dimensions))
                is_near = search.is_near(
                    _to_scaled_matrix(subset["embedding"]),
                    _to_scaled_matrix(subset["pivot_embedding"]),
                )
                yield subset.select(output_columns).filter(is_near)

    candidates = join_dimension(_explode_cells(assigned), pivots, _CELL_KEYS).where(
        "pivot IS NOT NULL"
    )
    schema = ", ".join(f"{name} long" for name in output_columns)
    neighbors = candidates.select(
        *output_columns, "dimensions", "embedding", "pivot_embedding"
    ).mapInArrow(filter_near_pivot, schema)
    return neighbors.groupBy("node", "copies").agg(
        F.min_by("pivot", "pivot_hash").alias("core")
    )


def _build_core_edges(cores: DataFrame) -> DataFrame:
    core_sizes = stored(cores.groupBy("core").agg(F.sum("copies").alias("total")))
    return join_dimension(cores, core_sizes, ["core"]).selectExpr(
        "node", "total - copies AS links", "core AS reaches"
    )


def _tiles(members: DataFrame, crowded: DataFrame, tile_rows: int) -> DataFrame:
    """Hash-partition each cell into parts, and replicate each member to every tile (`low`, `high`) with its part.

    The cell's largest core is assigned the last parts, which are paired with all earlier parts but not with each other.
    """
    core_counts = members.where("core IS NOT NULL").groupBy(*_CELL_KEYS, "core").count()
    largest_cores = core_counts.groupBy(*_CELL_KEYS).agg(
        F.max(F.struct("count", "core")).alias("largest")
    )
    core_size = F.coalesce("largest.count", F.lit(0))
    layouts = crowded.join(largest_cores, _CELL_KEYS, "left").select(
        *_CELL_KEYS,
        F.col("largest.core").alias("inner_core"),
        F.ceil(core_size / tile_rows).alias("inner_parts"),
        F.ceil((F.col("size") - core_size) / tile_rows).alias("outer_parts"),
    )
    with_layout = join_dimension(members, stored(layouts), _CELL_KEYS).fillna(
        {"inner_parts": 0, "outer_parts": 1}
    )
    replicated = with_layout.where("outer_parts > 0").selectExpr(
        "*",
        "if(core = inner_core, outer_parts + pmod(hash, inner_parts), pmod(hash, outer_parts)) AS part",
        "explode(sequence(0, outer_parts + if(core = inner_core, 0, inner_parts) - 1)) AS other",
    )
    tile_columns = {
        "low": F.least("part", "other"),
        "high": F.greatest("part", "other"),
    }
    return replicated.withColumns(
        tile_columns | {"core": F.coalesce("core", _singleton_core())}
    )


def _find_tile_edges(rows: pa.Table, search: CosineLshSearch) -> pa.Table:
    """Find the edges between two parts of a cell, or within a single part."""
    vectors = _to_scaled_matrix(rows["embedding"].combine_chunks())
    nodes = rows["node"].to_numpy()
    low_rows, high_rows = (
        np.flatnonzero(pc.equal(rows["part"], rows[side]).to_numpy())
        for side in ("low", "high")
    )
    link_counts = np.zeros(len(rows), np.int64)
    components = np.arange(len(rows))
    if len(rows) > 1 and len(low_rows) and len(high_rows):
        candidate_mask = (
            search.collisions(vectors[low_rows], vectors[high_rows])
            >= search.required_count()
        )
        if len(low_rows) == len(rows):
            candidate_mask = np.triu(candidate_mask, 1)
        # Count each pair once: in its shared core, or else in the first hash table in which it shares a cell.
        cells = (
            rows["cells"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
        )
        for group_ids in (
            rows["core"].to_numpy(),
            *cells.T[: rows["cutting"][0].as_py()],
        ):
            candidate_mask &= group_ids[low_rows, None] != group_ids[high_rows]

        copies = rows["copies"].to_numpy()
        for query, matches in search.verify(
            vectors[low_rows], vectors[high_rows], candidate_mask
        ):
            source = low_rows[query]
            neighbors = high_rows[matches]
            link_counts[source] += copies[neighbors].sum()
            link_counts[neighbors] += copies[source]
            if (components[neighbors] != components[source]).any():
                components[np.isin(components, components[neighbors])] = components[
                    source
                ]
    has_links = link_counts > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "links": link_counts[has_links],
            "reaches": nodes[components[has_links]],
        }
    )
