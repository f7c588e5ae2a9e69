"""LSH keys for edit distance, sampled from the CGK embedding (Chakraborty, Goldenberg and Koucký, 2016).

A random walk over a string emits the current symbol at each step, then advances or stays based on a random bit
determined by the step and the symbol. After an edit, the walks over two strings diverge until they resynchronize, so
a small edit distance gives a small Hamming distance between outputs. A key hashes the output at a few random steps.
"""

from dataclasses import dataclass

import numpy as np

from pacelake.llm.arrays import splitmix64

SAMPLED_STEPS = 4
MAX_WALKS = 2048

_NUM_TRIALS = 400
_WALK_BATCH_SIZE = 16


@dataclass
class Walks:
    """Independent random walks over fixed-size windows.

    Each walk has one column in `coins` (seeds for its random bits) and one in `weights` (hash weights for its key).
    """

    coins: np.ndarray
    weights: np.ndarray

    @classmethod
    def draw(
        cls, window_size: int, num_walks: int, rng: np.random.Generator
    ) -> "Walks":
        """Generate walks long enough to cover `window_size` symbols on average. Unsampled steps have weight 0."""
        shape = (2 * window_size, num_walks)
        sample_mask = rng.random(shape).argsort(axis=0) < SAMPLED_STEPS
        coins = rng.integers(1 << 32, size=shape, dtype=np.uint32) | np.uint32(1)
        return cls(
            coins,
            (rng.integers(1 << 64, size=shape, dtype=np.uint64) | np.uint64(1))
            * sample_mask,
        )

    @classmethod
    def reaching(
        cls, recall: float, window_size: int, num_edits: int, rng: np.random.Generator
    ) -> "Walks":
        """Generate enough walks that windows `num_edits` random edits apart share a key with probability `recall`.

        The theoretical distortion bound is far too loose to choose the number of walks, so recall is simulated.
        """
        original = np.arange(window_size)
        edited = np.array(
            [_apply_random_edits(original, num_edits, rng) for _ in range(_NUM_TRIALS)]
        )
        symbol_offsets = np.arange(_NUM_TRIALS)[:, None] * (window_size + 1)
        originals = original + symbol_offsets
        edited = edited + symbol_offsets
        batches = []
        while not batches or len(edited) > (1 - recall) * _NUM_TRIALS:
            if len(batches) * _WALK_BATCH_SIZE >= MAX_WALKS:
                raise ValueError(
                    f"A recall of {recall} is out of reach with {num_edits} edits in {window_size} words."
                )
            batches.append(
                cls.draw(window_size, _WALK_BATCH_SIZE if num_edits else 1, rng)
            )
            unmatched = (batches[-1].keys(originals) != batches[-1].keys(edited)).all(
                axis=1
            )
            originals = originals[unmatched]
            edited = edited[unmatched]
        return cls(
            np.hstack([walks.coins for walks in batches]),
            np.hstack([walks.weights for walks in batches]),
        )

    def __len__(self) -> int:
        return self.coins.shape[1]

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Compute one key per window and walk. Past the end of a window, a walk reads 0 and stops advancing."""
        num_windows, window_size = windows.shape
        symbols = np.zeros((num_windows, window_size + 1), np.uint32)
        symbols[:, :window_size] = splitmix64(windows) >> np.uint64(32)
        positions = np.tile(np.arange(num_windows) * (window_size + 1), (len(self), 1))
        keys = np.repeat(splitmix64(self.coins[0])[:, None], num_windows, axis=1)
        for coins, weights in zip(self.coins, self.weights):
            emitted = symbols.take(positions)
            sampled_walks = np.flatnonzero(weights)
            keys[sampled_walks] += emitted[sampled_walks] * weights[sampled_walks, None]
            positions += (emitted * coins[:, None]) >> np.uint32(31)
        return keys.T


def _apply_random_edits(
    symbols: np.ndarray, num_edits: int, rng: np.random.Generator
) -> list[int]:
    """Return a copy with random insertions, deletions and substitutions, padded or truncated to the input length."""
    size = oov_symbol = len(symbols)
    edited = symbols.tolist()
    for position, edit_type in zip(
        np.sort(rng.permutation(size)[:num_edits])[::-1],
        rng.integers(3, size=num_edits),
    ):
        edited[position : position + 1] = (
            [oov_symbol, edited[position]],
            [],
            [oov_symbol],
        )[edit_type]
    return (edited + [oov_symbol] * size)[:size]
