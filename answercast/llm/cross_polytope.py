"""Cross-polytope LSH, based on Andoni et al., "Practical and Optimal LSH for Angular Distance".

Each hash function rotates a unit vector and returns the nearest signed axis. The rotation is
approximated by three rounds of random sign flips and a fast Hadamard transform. A table's key
concatenates several hash functions; the last may use only a subset of the axes, so that a key
can have any number of bits.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_ROTATION_ROUNDS = 3


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column. The column length must be a power of two."""
    num_rows, num_columns = columns.shape
    for level in range(num_rows.bit_length() - 1):
        low, high = columns.reshape(
            num_rows >> level + 1, 2, num_columns << level
        ).swapaxes(0, 1)
        columns = np.stack([low + high, low - high], axis=1)
    return columns.reshape(num_rows, num_columns) / np.sqrt(num_rows)


@dataclass(frozen=True)
class CrossPolytopeHasher:
    """Hashes vectors of length `dimension` to keys of `bits` bits in `tables` independent hash tables.

    The rotations are derived from `seed`, so only these parameters need to be sent to tasks.
    """

    dimension: int
    tables: int
    bits: int
    seed: int

    def keys(self, vectors: np.ndarray, table_index: int) -> np.ndarray:
        """Return the bucket key of each row."""
        keys = np.zeros(len(vectors), np.int64)
        for projections in self._projections(vectors, table_index):
            keys = keys * projections.shape[1] + projections.argmax(axis=1)
        return keys

    def probes(
        self, vectors: np.ndarray, table_index: int, num_probes: int
    ) -> np.ndarray:
        """Return the `num_probes` buckets most likely to contain each row's neighbours, starting with its own.

        The cost of probing an axis is the squared difference between its projection and the largest one.
        """
        keys, costs = np.zeros((len(vectors), 1), np.int64), np.zeros((len(vectors), 1))
        for projections in self._projections(vectors, table_index):
            axis_costs = (projections.max(axis=1, keepdims=True) - projections) ** 2
            sorted_axes = axis_costs.argsort(axis=1, kind="stable")
            # Prune candidates: pairing the i-th key with the j-th axis costs at least as much as i * j combinations.
            min_ranks = np.outer(
                np.arange(keys.shape[1]) + 1, np.arange(sorted_axes.shape[1]) + 1
            )
            key_rank, axis_rank = np.nonzero(min_ranks <= num_probes)
            keys = keys[:, key_rank] * sorted_axes.shape[1] + sorted_axes[:, axis_rank]
            costs = (
                costs[:, key_rank]
                + np.take_along_axis(axis_costs, sorted_axes, axis=1)[:, axis_rank]
            )
            best_indices = costs.argsort(axis=1, kind="stable")[:, :num_probes]
            keys, costs = (
                np.take_along_axis(values, best_indices, axis=1)
                for values in (keys, costs)
            )
        return keys

    def _projections(
        self, vectors: np.ndarray, table_index: int
    ) -> Iterator[np.ndarray]:
        """Yield the projections of the rotated unit vectors onto the signed axes, for each hash function in a table."""
        log2_padded_dim = (self.dimension - 1).bit_length()
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors = np.zeros((1 << log2_padded_dim, len(vectors)))
        unit_vectors[: self.dimension] = scaled.T / np.linalg.norm(scaled, axis=1)
        rng = np.random.default_rng([self.seed, table_index])
        for remaining_bits in range(self.bits, 0, -(log2_padded_dim + 1)):
            rotated = unit_vectors
            for signs in rng.choice(
                [-1.0, 1.0], (_ROTATION_ROUNDS, len(unit_vectors), 1)
            ):
                rotated = hadamard_transform(signs * rotated)
            truncated = rotated[: 1 << min(remaining_bits - 1, log2_padded_dim)].T
            yield np.hstack([truncated, -truncated])
