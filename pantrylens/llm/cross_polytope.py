"""Multiprobe cross-polytope locality-sensitive hashing (LSH).

Based on Andoni et al., "Practical and Optimal LSH for Angular Distance" (2015). Three passes of
random sign flips and a fast Hadamard transform approximate a random rotation, and the hash value is
the signed axis nearest to the rotated vector. Each table's bucket ID concatenates several hashes,
the last of which may use fewer axes.
"""

from dataclasses import dataclass

import numpy as np

_PASSES = 3


def hadamard_transform(matrix: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to rows whose length is a power of two."""
    size = matrix.shape[1]
    columns, stride = matrix.T.copy(), 1
    while stride < size:
        low, high = columns.reshape(size // (2 * stride), 2, -1).transpose(1, 0, 2)
        low[:], high[:] = low + high, low - high
        stride *= 2
    return columns.T / size**0.5


@dataclass(frozen=True)
class CrossPolytopeHasher:
    """LSH with ``tables`` hash tables of ``2 ** bits`` buckets, for vectors around ``centre``."""

    centre: np.ndarray
    radius: float
    bits: int
    tables: int
    seed: int = 0

    def on_sphere(self, vectors: np.ndarray) -> np.ndarray:
        """Project vectors onto the unit sphere one dimension up, zero-padded to a power of two.

        The inverse stereographic projection maps balls to spherical caps, so vectors that are close
        in Euclidean distance are also close in angle, regardless of their norms.
        """
        scaled = np.clip((vectors - self.centre) / self.radius, -1e100, 1e100)
        squared_norms = np.einsum("ij,ij->i", scaled, scaled)[:, None]
        unit_vectors = np.zeros((len(vectors), self._size))
        unit_vectors[:, : len(self.centre) + 1] = np.hstack(
            [2 * scaled, squared_norms - 1]
        ) / (squared_norms + 1)
        return unit_vectors

    def probes(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the ``num_probes`` buckets most likely to hold neighbours, per vector and table.

        The vector's own bucket comes first. An axis costs the squared difference between its score
        and the nearest axis's, and a bucket costs the sum over its hashes. Fewer buckets are
        returned only if the table has fewer than ``num_probes``.
        """
        unit_vectors = self.on_sphere(vectors)
        table_probes = []
        for table in range(self.tables):
            buckets = np.zeros((len(unit_vectors), 1), np.int64)
            costs = np.zeros((len(unit_vectors), 1))
            for hash_index, num_axes in enumerate(self._axes()):
                rotated = self._rotate(unit_vectors, table, hash_index)[:, :num_axes]
                scores = np.hstack([rotated, -rotated])
                vertex_costs = (scores.max(axis=1, keepdims=True) - scores) ** 2
                vertices, vertex_costs = _select_lowest_costs(vertex_costs, num_probes)
                # Prune pairs whose rank product exceeds num_probes: they cannot be in the top k.
                rank_products = np.outer(
                    np.arange(costs.shape[1]) + 1, np.arange(vertex_costs.shape[1]) + 1
                )
                prefix_idx, vertex_idx = np.nonzero(rank_products <= num_probes)
                best_idx, costs = _select_lowest_costs(
                    costs[:, prefix_idx] + vertex_costs[:, vertex_idx], num_probes
                )
                candidates = (
                    buckets[:, prefix_idx] * 2 * num_axes + vertices[:, vertex_idx]
                )
                buckets = np.take_along_axis(candidates, best_idx, axis=1)
            table_probes.append(buckets)
        return np.stack(table_probes, axis=1)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket ID in each table."""
        return self.probes(vectors, 1)[:, :, 0]

    @property
    def _size(self) -> int:
        return max(1 << len(self.centre).bit_length(), 32)

    def _axes(self) -> list[int]:
        """Return the number of axes used by each hash in a bucket ID."""
        num_full_hashes, remaining_bits = divmod(self.bits, self._size.bit_length())
        return [self._size] * num_full_hashes + (
            [1 << (remaining_bits - 1)] if remaining_bits else []
        )

    def _rotate(
        self, unit_vectors: np.ndarray, table: int, hash_index: int
    ) -> np.ndarray:
        rng = np.random.default_rng([self.seed, table, hash_index])
        for sign_flips in rng.choice([-1.0, 1.0], (_PASSES, self._size)):
            unit_vectors = hadamard_transform(unit_vectors * sign_flips)
        return unit_vectors


def _select_lowest_costs(costs: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of the ``k`` lowest costs in each row, in ascending order."""
    if k == 1:
        indices = costs.argmin(axis=1, keepdims=True)
    else:
        indices = np.argsort(costs, axis=1, kind="stable")[:, :k]
    return indices, np.take_along_axis(costs, indices, axis=1)
