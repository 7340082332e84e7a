"""Multiprobe cross-polytope locality-sensitive hashing (LSH).

Each vector is pseudo-randomly rotated by three rounds of random sign flips and a fast Hadamard
transform, then assigned to the nearest signed axis. A table concatenates several such hashes; the
last may use fewer axes so that the bucket count can scale with the number of vectors. Additional
probes visit the next-closest buckets.

See Andoni et al., "Practical and Optimal LSH for Angular Distance", NeurIPS 2015.
"""

from dataclasses import dataclass
from math import ceil, prod
from typing import Self

import numpy as np

_ROUNDS = 3

# Below this dimension, Hadamard transforms approximate random rotations poorly.
_MIN_WIDTH = 32


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Apply the unnormalized Walsh-Hadamard transform to each column of power-of-two length."""
    width, n_columns = columns.shape
    for stride in (1 << level for level in range(width.bit_length() - 1)):
        upper, lower = columns.reshape(
            width // (2 * stride), 2, stride * n_columns
        ).transpose(1, 0, 2)
        columns = np.stack([upper + lower, upper - lower], 1)
    return columns.reshape(width, n_columns)


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """LSH ``tables`` over vectors padded to ``width``. ``axes`` gives each hash's axis count."""

    width: int
    axes: tuple[int, ...]
    tables: int
    seed: int = 0

    @classmethod
    def sized(cls, dimension: int, buckets: float, tables: int, seed: int = 0) -> Self:
        """Create tables that each have at least ``buckets`` buckets and one full polytope."""
        width = max(1 << (dimension - 1).bit_length(), _MIN_WIDTH)
        axes = [width]
        while (buckets := buckets / (2 * axes[-1])) > 1:
            axes.append(min(ceil(buckets / 2), width))
        return cls(width, tuple(axes), tables, seed)

    @property
    def buckets(self) -> int:
        """Number of buckets per table. Ids are global: table ``t`` starts at ``t * buckets``."""
        return prod(2 * n_axes for n_axes in self.axes)

    def probes(self, unit_vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the ``n_probes`` closest buckets per vector and table, its own bucket first."""
        padded = np.zeros((self.width, len(unit_vectors)), np.float32)
        padded[: unit_vectors.shape[1]] = unit_vectors.T
        return np.stack(
            [self._probe(padded, table, n_probes) for table in range(self.tables)], 1
        )

    def _probe(self, padded: np.ndarray, table: int, n_probes: int) -> np.ndarray:
        n_vectors = padded.shape[1]
        rng = np.random.default_rng([self.seed, table])
        buckets, costs = np.full((n_vectors, 1), table), np.zeros(
            (n_vectors, 1), np.float32
        )
        for n_axes in self.axes:
            rotated = padded
            for signs in rng.choice(np.float32([-1, 1]), (_ROUNDS, self.width, 1)):
                rotated = hadamard(rotated * signs)
            projections = np.concatenate([rotated[:n_axes], -rotated[:n_axes]]).T
            vertex_costs = (projections.max(1, keepdims=True) - projections) ** 2
            vertices = _smallest_indices(vertex_costs, n_probes)
            # Pairing the i-th best bucket and j-th best vertex is needed only if i * j <= n_probes.
            ranks = np.arange(1, n_probes + 1)
            bucket_indices, vertex_indices = np.nonzero(
                ranks[: costs.shape[1], None] * ranks[: 2 * n_axes] <= n_probes
            )
            costs = costs[:, bucket_indices] + np.take_along_axis(
                vertex_costs, vertices[:, vertex_indices], 1
            )
            buckets = (
                buckets[:, bucket_indices] * 2 * n_axes + vertices[:, vertex_indices]
            )
            best = _smallest_indices(costs, n_probes)
            buckets, costs = (
                np.take_along_axis(values, best, 1) for values in (buckets, costs)
            )
        return buckets


def _smallest_indices(costs: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the ``count`` smallest values in each row, smallest value first."""
    if count == 1:
        return costs.argmin(1, keepdims=True)
    return np.argsort(costs, 1, kind="stable")[:, :count]
