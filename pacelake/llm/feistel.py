"""A keyed permutation of 0 to n - 1, computed per index without a lookup table or a sort."""

import hashlib
from collections.abc import Callable

import numpy as np

from pacelake.llm.arrays import splitmix64

NUM_ROUNDS = 8


class FeistelPermutation:
    """Pseudorandom permutation of `range(size)`, using a Feistel network over the next power of four.

    Out-of-range results are permuted again until they fall in range. This cycle-walking keeps the mapping bijective
    and takes fewer than four iterations on average.
    """

    def __init__(self, size: int, key: str):
        self.size = size
        self._half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
        self._mask = np.uint64((1 << int(self._half)) - 1)
        self._round_keys = np.frombuffer(
            hashlib.shake_128(key.encode()).digest(8 * NUM_ROUNDS), "<u8"
        )

    def forward(self, indexes: np.ndarray) -> np.ndarray:
        """Return the permuted position of each index."""
        return self._walk(
            indexes, lambda values: self._network(values, self._round_keys)
        )

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Return the original index for each permuted position (the inverse of `forward`)."""
        return self._walk(
            positions, lambda values: self._network(values, self._round_keys[::-1])
        )

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        left = values >> self._half
        right = values & self._mask
        for round_key in round_keys:
            left, right = right, left ^ (splitmix64(right ^ round_key) & self._mask)
        return (right << self._half) | left

    def _walk(
        self, values: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        if ((values < 0) | (values >= self.size)).any():
            raise ValueError(
                f"Only the numbers from 0 to {self.size - 1} are permuted."
            )
        values = permute(values.astype(np.uint64))
        out_of_range = np.flatnonzero(values >= self.size)
        while len(out_of_range):
            values[out_of_range] = permute(values[out_of_range])
            out_of_range = out_of_range[values[out_of_range] >= self.size]
        return values.astype(np.int64)
