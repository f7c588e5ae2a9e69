"""Test LSH collision counting against brute-force pairwise cosine similarity, using synthetic vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pacelake.llm import embedding_dedup, jobs
from pacelake.llm.collisions import CosineLshSearch
from pacelake.llm.embedding_dedup import cluster_embeddings
from pacelake.session import temporary_settings
from tests.builders import NO_BROADCAST, make_df, values

SCHEMA = "vec_id long, embedding array<double>, label int"
RESULT_COLUMNS = "vec_id", "n_links", "component_id", "kept"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """For each unit vector, return a random unit vector with exactly the given cosine similarity to it."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    adjacency = (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    roots, prev_roots = np.arange(len(vectors)), None
    while not np.array_equal(roots, prev_roots):
        roots, prev_roots = np.where(adjacency, roots, len(roots)).min(axis=1), roots
    return [
        (vec_id, adjacency[vec_id].sum() - 1, root, vec_id == root)
        for vec_id, root in enumerate(roots)
    ]


def table(spark, vectors: np.ndarray, labels: np.ndarray):
    return make_df(
        spark, SCHEMA, list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    )


def test_collisions_count_projections_within_window():
    rng = np.random.default_rng(1)
    search = CosineLshSearch()
    queries = rng.standard_normal((30, 4))
    candidates = rng.standard_normal((500, 4))
    directions = np.random.default_rng([search.seed, 0]).standard_normal(
        (search.projections, 4)
    )
    distances = np.abs(
        (normalize_vectors(queries)[:, None] - normalize_vectors(candidates))
        @ directions.T
    )
    assert np.array_equal(
        search.collisions(queries, candidates), (distances <= 1.3 * 0.2).sum(axis=2)
    )


@pytest.mark.parametrize("planes", [0, 6, 20])
def test_meets_recall_at_threshold_and_prunes_unrelated_pairs_for_any_plane_count(
    planes,
):
    rng = np.random.default_rng(2)
    recalled = []
    pruned = []
    for seed in range(10):
        search = CosineLshSearch(seed=seed)
        vectors = normalize_vectors(rng.standard_normal((400, 64)))
        neighbors = rotate_to_cosine(vectors, search.threshold, rng)
        is_candidate = search.collisions(vectors, neighbors) >= search.required_count()
        recalled.append(
            is_candidate.diagonal()
            & (search.cells(vectors, planes) == search.cells(neighbors, planes)).any(
                axis=1
            )
        )
        pruned.append(~np.triu(is_candidate, 1))
    assert np.mean(recalled) > 0.985 and np.mean(pruned) > 0.999


def test_pairs_per_vector_grow_sublinearly_with_label_size():
    search = CosineLshSearch()

    def pairs_per_vector(size: int) -> float:
        planes = search.planes(size, 0)
        return search.cuttings(planes) * size / 2**planes

    assert math.log(pairs_per_vector(10**10) / pairs_per_vector(10**5), 10**5) < 0.2
    assert search.planes(500, 0) == 0 and search.planes(10**7, 0.7) > search.planes(
        10**7, 0
    )


@pytest.mark.parametrize(
    ("pairs_per_move", "tile_rows"),
    [(1024, 2048), (1, 25)],
    ids=["whole", "cells and tiles"],
)
def test_duplicates_clusters_and_chains_match_brute_force(
    spark, pairs_per_move, tile_rows
):
    rng = np.random.default_rng(3)
    base_vectors = normalize_vectors(rng.standard_normal((900, 32)))
    cluster = rotate_to_cosine(np.repeat(base_vectors[:1], 200, axis=0), 0.99, rng)
    chain = np.zeros((12, 32))
    chain[:, 0], chain[:, 1] = np.cos(0.15 * np.arange(12)), np.sin(
        0.15 * np.arange(12)
    )
    near_misses = rotate_to_cosine(base_vectors[10:60], 0.9799, rng)
    vectors = np.vstack(
        [
            base_vectors,
            cluster,
            chain,
            near_misses,
            np.repeat(cluster[:1], 400, axis=0),
            3 * base_vectors[1:4],
        ]
    )
    labels = np.append(np.zeros(len(vectors) - 1, int), 1)
    order = rng.permutation(len(vectors))
    search = CosineLshSearch(recall=1 - 1e-7, pairs_per_move=pairs_per_move)
    assert (search.planes(1100, 0.03) > 0) == (pairs_per_move == 1)
    with temporary_settings(spark, NO_BROADCAST):
        actual = values(
            cluster_embeddings(
                table(spark, vectors[order], labels[order]), search, tile_rows
            ),
            *RESULT_COLUMNS,
        )
    assert actual == brute_force_dedup(vectors[order], labels[order])


def test_vectors_near_same_pivot_meet_similarity_threshold():
    half_angle = math.acos(0.98) / 2
    search = CosineLshSearch()
    angles = np.array([half_angle - 1e-6, 1e-6 - half_angle, half_angle + 1e-6])
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    assert search.is_near(3 * vectors, np.array([[2.0, 0]] * 3)).tolist() == [
        True,
        True,
        False,
    ]
    assert vectors[0] @ vectors[1] >= 0.98


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST], ids=["broadcast", "shuffled"])
def test_large_dense_cluster_is_counted_exactly_without_self_join(
    spark, monkeypatch, settings
):
    rng = np.random.default_rng(5)
    base_vectors = normalize_vectors(rng.standard_normal((60, 32)))
    core, boundary, outer, other_label = (
        rotate_to_cosine(np.repeat(base_vectors[:1], count, axis=0), cosine, rng)
        for count, cosine in ((2400, 0.999), (10, 0.996), (10, 0.981), (200, 0.9999))
    )
    vectors = np.vstack([base_vectors, core, boundary, outer, core[:30], other_label])
    labels = np.append(
        np.zeros(len(vectors) - len(other_label), int), np.ones(len(other_label), int)
    )
    row_counts = []
    original_tiles = embedding_dedup._tiles

    def spy_tiles(members, *args):
        tiles = original_tiles(members, *args)
        row_counts.extend([members.count(), tiles.count()])
        return tiles

    monkeypatch.setattr(embedding_dedup, "_tiles", spy_tiles)
    with temporary_settings(spark, settings):
        result = cluster_embeddings(
            table(spark, vectors, labels),
            CosineLshSearch(recall=1 - 1e-7),
            tile_rows=100,
        )
        assert values(result, *RESULT_COLUMNS) == brute_force_dedup(vectors, labels)
    assert row_counts[1] < 2 * row_counts[0]


def test_defaults_find_pairs_just_above_threshold_regardless_of_partitioning(spark):
    rng = np.random.default_rng(4)
    base_vectors = normalize_vectors(rng.standard_normal((4000, 64)) + 0.3)
    df = table(
        spark,
        np.vstack([base_vectors, rotate_to_cosine(base_vectors, 0.9801, rng)]),
        np.zeros(8000, int),
    )
    actual = values(cluster_embeddings(df.coalesce(1)), *RESULT_COLUMNS)
    assert all(
        (n_links, root) in ((0, vec_id), (1, vec_id % 4000))
        for vec_id, n_links, root, _ in actual
    )
    assert np.mean([n_links for _, n_links, _, _ in actual]) > 0.98
    assert values(cluster_embeddings(df.repartition(7)), *RESULT_COLUMNS) == actual


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 1)]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    rows += [
        (30, [1e300, 2e300], 1),
        (31, [1e-300, 2e-300], 1),
        *[(32, [1.0, 2.0], 1)] * 2,
        (None, [1.0, 2.0], 1),
    ]
    conflicting_cols = dict.fromkeys(
        ["key", "node", "cells", "salt", "root", "kept", "dimensions"], F.lit("theirs")
    )
    actual = values(
        cluster_embeddings(make_df(spark, SCHEMA, rows).withColumns(conflicting_cols)),
        *RESULT_COLUMNS,
    )
    assert actual == [
        (None, 4, 30, False),
        *singletons,
        (30, 4, 30, True),
        (31, 4, 30, False),
        *[(32, 4, 30, False)] * 2,
    ]


def test_empty_input_returns_no_rows(spark):
    assert values(cluster_embeddings(make_df(spark, SCHEMA, [])), *RESULT_COLUMNS) == []


def test_sample_embeddings_match_brute_force(spark, sample_dir):
    rows = values(
        spark.read.parquet(f"{sample_dir}/embeddings.parquet"),
        "vec_id",
        "embedding",
        "label",
    )
    _, vectors, labels = map(np.array, zip(*rows))
    assert values(
        jobs.embedding_duplicates(spark, sample_dir), *RESULT_COLUMNS
    ) == brute_force_dedup(vectors, labels)
