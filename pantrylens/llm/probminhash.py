"""Weighted word shingles, probability Jaccard similarity, and ProbMinHash signatures.

Based on Ertl, "ProbMinHash" (2020), and Moulton and Jiang, "Maximally Consistent Sampling and the
Jaccard Index of Probability Distributions" (2018). A shingle's weight is its relative frequency in
the text. If no shingle repeats within a text, the similarity reduces to the standard Jaccard index.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from pantrylens.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    mix64,
)
from pantrylens.llm.words import Words, window_hashes

# Per-batch limits on the Poisson arrivals sampled and the shared-shingle matrix cells allocated.
_MAX_ARRIVALS_PER_BATCH = 1 << 16
_MAX_CELLS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class Shingles:
    """The distinct shingles of each text in a batch, stored as sorted hashes with weights."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "Shingles":
        """Build shingles of ``width`` lowercased words.

        A shorter text yields a single shingle, provided it has at least one word.
        """
        words = Words.of(pc.utf8_lower(texts))
        starts = words.bounds[:-1] + np.arange(len(texts)) * width
        padded = np.zeros(len(words.codes) + len(texts) * width, np.uint64)
        padded[concat_ranges(starts, words.lengths)] = words.hashes()
        counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
        hashes = window_hashes(padded, width)[concat_ranges(starts, counts)]
        bounds = lengths_to_offsets(counts)
        for start, end in pairwise(bounds.tolist()):
            hashes[start:end].sort()

        is_run_start = np.ones(len(hashes) + 1, bool)
        is_run_start[1:-1] = hashes[1:] != hashes[:-1]
        is_run_start[bounds] = True
        run_starts = np.flatnonzero(is_run_start)
        bounds = np.searchsorted(run_starts, bounds)
        return cls(
            hashes[run_starts[:-1]],
            np.diff(run_starts) / np.repeat(counts, np.diff(bounds)),
            bounds,
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def bag(self, text_idx: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hashes and weights of one text."""
        text_slice = slice(self.bounds[text_idx], self.bounds[text_idx + 1])
        return self.hashes[text_slice], self.weights[text_slice]

    def fingerprints(self) -> list[bytes]:
        """Return a 128-bit fingerprint per text, identical for texts with similarity 1."""
        bags = map(self.bag, range(len(self)))
        return [
            xxhash.xxh3_128_digest(b"".join(array.tobytes() for array in bag))
            for bag in bags
        ]

    def signatures(self, size: int) -> np.ndarray:
        """Compute a signature of ``size`` shingle hashes per text.

        The probability that two texts match in a given slot equals their similarity.

        Each shingle is a Poisson process with its weight as the rate and its hash as the seed.
        Each arrival is assigned to a slot, and each slot keeps the shingle that arrived first. A
        shingle stops sampling once its arrival time exceeds the maximum over its text's slots, so
        a text of ``n`` shingles needs about ``n + size * log(size)`` arrivals instead of
        ``n * size`` hashes.
        """
        text_idx = offsets_to_row_indices(self.bounds)
        seeds = mix64(self.hashes)
        min_times = np.full(len(self) * size, np.inf)
        slot_hashes = np.zeros(len(self) * size, np.uint64)
        stop_times = np.full(len(self), np.inf)
        elapsed = np.zeros(len(text_idx))
        active, n_drawn = np.arange(len(text_idx)), 0
        while len(active):
            steps = (
                np.arange(n_drawn, n_drawn + max(1, n_drawn // 2), dtype=np.uint64)[
                    :, None
                ]
                * GOLDEN_GAMMA
            )
            for batch in np.array_split(
                active, -(-len(active) * len(steps) // _MAX_ARRIVALS_PER_BATCH)
            ):
                bits = mix64(seeds[batch] + steps)
                wait_times = -np.log(((bits >> 24).view(np.int64) + 0.5) * 2.0**-40)
                times = (
                    elapsed[batch] + np.cumsum(wait_times, axis=0) / self.weights[batch]
                )
                slots = text_idx[batch] * size + ((bits & 0xFFFFFF) * size >> 24).view(
                    np.int64
                )
                np.minimum.at(min_times, slots.ravel(), times.ravel())
                min_idx = np.flatnonzero(min_times[slots] == times)
                slot_hashes[slots.ravel()[min_idx]] = self.hashes[
                    batch[min_idx % len(batch)]
                ]
                elapsed[batch] = times[-1]
            n_drawn += len(steps)
            active_texts = np.flatnonzero(np.bincount(text_idx[active]))
            stop_times[active_texts] = min_times.reshape(-1, size)[active_texts].max(
                axis=1
            )
            active = active[elapsed[active] < stop_times[text_idx[active]]]
        return slot_hashes.reshape(-1, size)

    def similarity(self, left_idx: int, right_idx: int) -> float:
        """Compute the exact probability Jaccard similarity of two texts in the batch.

        This is the sum, over shared shingles ``i``, of ``1 / sum_j max(x_j / x_i, y_j / y_i)``.
        When sorted by ``x / y``, the maximum is the second term up to ``i`` and the first after it.
        """
        (left_hashes, x), (right_hashes, y) = self.bag(left_idx), self.bag(right_idx)
        if not len(x) or not len(y):
            return 0.0
        positions = np.minimum(np.searchsorted(right_hashes, left_hashes), len(y) - 1)
        is_shared = right_hashes[positions] == left_hashes
        x, y = x[is_shared], y[positions[is_shared]]
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        return float(
            np.sum(1 / ((1 - np.cumsum(x)) / x + (1 - y.sum() + np.cumsum(y)) / y))
        )

    def similarity_ceilings(self) -> np.ndarray:
        """Compute an upper bound on the similarity of every pair of texts.

        If the shared shingles have total weight ``a`` in one text and ``b`` in the other, the bound
        is ``1 / (1 / a + 1 / b - 1)``. It is tight for texts without repeated shingles.
        """
        _, shingle_idx, doc_freq = np.unique(
            self.hashes, return_inverse=True, return_counts=True
        )
        shared = np.flatnonzero(doc_freq[shingle_idx] > 1)
        column_idx = (np.cumsum(doc_freq > 1) - 1)[shingle_idx[shared]]
        text_idx = offsets_to_row_indices(self.bounds)[shared]
        weights = self.weights[shared]

        overlap = np.zeros((len(self), len(self)))
        n_columns = int(np.sum(doc_freq > 1))
        batch_size = max(_MAX_CELLS_PER_BATCH // len(self), 1)
        for start in range(0, n_columns, batch_size):
            in_batch = (column_idx >= start) & (column_idx < start + batch_size)
            matrix = np.zeros((len(self), min(batch_size, n_columns - start)))
            matrix[text_idx[in_batch], column_idx[in_batch] - start] = weights[in_batch]
            overlap += matrix @ np.sign(matrix).T
        with np.errstate(divide="ignore"):
            return 1 / (1 / overlap + 1 / overlap.T - 1)


def compute_band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Hash each LSH band of each signature to a 64-bit key, seeded with the band index."""
    slots = signatures.reshape(len(signatures), bands, -1)
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), slots.shape[:2])
    for row in range(slots.shape[2]):
        keys = mix64(keys * GOLDEN_GAMMA + slots[:, :, row])
    return keys.view(np.int64)
