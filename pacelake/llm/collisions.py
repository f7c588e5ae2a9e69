"""Query-aware LSH: collision counting over 1-D projections, with windows centred on the query (Huang et al., 2015).

For two unit vectors at distance r, the difference of their Gaussian projections is normal with standard deviation r.
They collide if one falls within the other's window. The collision count over independent projections is binomial, so
the count that a pair at the threshold reaches with a target probability can be precomputed. Closer pairs reach it
with higher probability.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Fraction of the false-negative budget allocated to collision counting. The rest goes to hyperplane bucketing.
_COUNT_SHARE = 0.2
_MAX_PLANES = 62
_ROUNDING_MARGIN = 1e-12


@dataclass(frozen=True)
class CosineLshSearch:
    """LSH search that finds a pair with cosine similarity `threshold` with probability at least `recall`, on any data.

    `window` is the half-width of the query window, as a multiple of such a pair's distance. `pairs_per_move` is the
    cost of shuffling one vector, measured in pair comparisons. It only affects bucket granularity.
    """

    threshold: float = 0.98
    recall: float = 0.99
    projections: int = 24
    window: float = 1.3
    pairs_per_move: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1
            and 0 < self.recall < 1
            and 0 < self.projections < 256
        ):
            raise ValueError(
                "threshold and recall must lie between 0 and 1, and projections between 0 and 256."
            )

    def required_count(self) -> int:
        """Return the highest collision count cutoff that stays within the false-negative budget."""
        hit_prob = math.erf(self.window / math.sqrt(2))
        n = self.projections
        binomial_pmf = [
            math.comb(n, k) * hit_prob**k * (1 - hit_prob) ** (n - k) for k in range(n)
        ]
        return int(
            np.searchsorted(
                np.cumsum(binomial_pmf), _COUNT_SHARE * (1 - self.recall), "right"
            )
        )

    def cuttings(self, num_planes: int) -> int:
        """Return the number of hash tables, of `num_planes` hyperplanes each, needed to meet the recall target."""
        miss_prob = 1 - _collision_probability(self.threshold) ** num_planes
        miss_budget = (1 - _COUNT_SHARE) * (1 - self.recall)
        return (
            math.ceil(math.log(miss_budget) / math.log(min(miss_prob, 1 - 1e-12)))
            if miss_prob
            else 1
        )

    def planes(self, group_size: int, mean_cosine: float) -> int:
        """Return the number of hyperplanes per table that minimizes a group's cost. Anisotropic data needs more."""
        collision_prob = _collision_probability(mean_cosine)
        return min(
            range(_MAX_PLANES),
            key=lambda n: self.cuttings(n)
            * (self.pairs_per_move + group_size * collision_prob**n),
        )

    def cells(self, vectors: np.ndarray, num_planes: int) -> np.ndarray:
        """Return the bucket id for each vector and hash table, encoded as one sign bit per hyperplane."""
        num_tables = self.cuttings(num_planes)
        normals = np.random.default_rng([self.seed, 1]).standard_normal(
            (vectors.shape[1], num_tables * num_planes)
        )
        return (vectors @ normals > 0).reshape(len(vectors), num_tables, num_planes) @ (
            1 << np.arange(num_planes)
        )

    def collisions(self, queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Count the colliding projections for each query-candidate pair. Requires fewer than 32,768 `candidates`."""
        directions = np.random.default_rng([self.seed, 0]).standard_normal(
            (self.projections, queries.shape[1])
        )
        query_projs, candidate_projs = (
            directions @ vectors.T / np.linalg.norm(vectors, axis=1)
            for vectors in (queries, candidates)
        )
        half_width = self.window * math.sqrt(2 - 2 * self.threshold)
        counts = np.zeros((len(queries), len(candidates)), np.uint8)
        ranks = np.empty(len(candidates), np.uint16)
        for query_proj, candidate_proj in zip(query_projs, candidate_projs):
            order = np.argsort(candidate_proj)
            ranks[order] = np.arange(len(order))
            start = np.searchsorted(
                candidate_proj[order], query_proj - half_width, "left"
            ).astype(np.uint16)
            end = np.searchsorted(
                candidate_proj[order], query_proj + half_width, "right"
            ).astype(np.uint16)
            # A window is a range of ranks. Ranks below `start` wrap around in uint16, so one test covers both bounds.
            counts += ranks - start[:, None] < (end - start)[:, None]
        return counts

    def verify(
        self, queries: np.ndarray, candidates: np.ndarray, pair_mask: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (query index, match indices) for the pairs in `pair_mask` whose exact cosine meets the threshold."""
        query_norms = np.linalg.norm(queries, axis=1)
        candidate_norms = np.linalg.norm(candidates, axis=1)
        for query_idx in np.flatnonzero(pair_mask.any(axis=1)):
            candidate_idx = np.flatnonzero(pair_mask[query_idx])
            cosines = (
                candidates[candidate_idx]
                @ queries[query_idx]
                / (query_norms[query_idx] * candidate_norms[candidate_idx])
            )
            if len(matches := candidate_idx[cosines >= self.threshold]):
                yield query_idx, matches

    def is_near(self, vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """Check whether each vector is within half the threshold angle of its pivot.

        Any two such vectors with the same pivot are guaranteed to meet the threshold.
        """
        cosines = (vectors * pivots).sum(axis=1) / (
            np.linalg.norm(vectors, axis=1) * np.linalg.norm(pivots, axis=1)
        )
        return cosines >= math.sqrt((1 + self.threshold) / 2) + _ROUNDING_MARGIN


def _collision_probability(cosine: float) -> float:
    """Return the probability that two vectors fall on the same side of a random hyperplane through the origin."""
    return 1 - math.acos(min(cosine, 1)) / math.pi
