"""A keyed pseudorandom permutation of ``range(size)`` that each task can compute independently."""

from dataclasses import dataclass

import numpy as np

from barloom.llm.arrays import mix64

_ROUNDS = 6


@dataclass(frozen=True)
class FeistelPermutation:
    """A balanced Feistel network over the smallest even bit width that covers ``size`` values.

    Out-of-range results are permuted again until they fall in range (cycle-walking). This keeps
    the mapping bijective and takes at most four passes on average.
    """

    size: int
    key: int

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Map each index to its permuted position."""
        return self._walk(indices, self._round_keys())

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Map each permuted position back to its original index."""
        return self._walk(positions, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        key = mix64(np.array([self.key % 2**64], np.uint64))
        return mix64(key + np.arange(1, _ROUNDS + 1, dtype=np.uint64))

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only numbers from 0 to {self.size - 1} can be permuted")
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        mask = (1 << half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for round_key in round_keys:
                left, right = right, left ^ (mix64(right + round_key) & mask)
            # Swap the halves back so that running the rounds in reverse order inverts the pass.
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)
