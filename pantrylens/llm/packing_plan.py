"""Compute sequence packing patterns and their repeat counts from a length histogram.

Uses non-negative least-squares histogram packing (NNLSHP) from Krell et al., "Efficient Sequence
Packing without Cross-contamination" (2021). The cost depends on the context window size, not on
the number of documents. Lengths are measured in slots, and ``histogram[n]`` is the number of
chunks of ``n`` slots, up to the full window.
"""

from collections import Counter
from typing import NamedTuple

import numpy as np

from pantrylens.llm.arrays import concat_ranges

# The solver stops when no combination reduces the error by more than this fraction of the total
# chunk count.
TOLERANCE = 1e-7


class PackingPattern(NamedTuple):
    """A layout used by ``repeats`` sequences, each with ``pieces[n]`` chunks of ``n`` slots."""

    pieces: Counter
    repeats: int
    solved: bool


def plan_sequences(histogram: np.ndarray, max_depth: int) -> list[PackingPattern]:
    """Return packing patterns that together cover the histogram exactly."""
    combinations = enumerate_exact_fits(histogram > 0, max_depth)
    repeats = solve_repeats(combinations, histogram)
    remaining = histogram.astype(np.int64)
    patterns = []

    def add_pattern(chunks: Counter, max_repeats: int, solved: bool) -> None:
        count = int(
            min(max_repeats, *[remaining[length] // n for length, n in chunks.items()])
        )
        if count:
            patterns.append(PackingPattern(chunks, count, solved))
            for length, n in chunks.items():
                remaining[length] -= n * count

    for i in sorted(np.flatnonzero(repeats), key=lambda i: -repeats[i]):
        add_pattern(
            Counter(filter(None, combinations[i].tolist())),
            round(repeats[i]),
            solved=True,
        )
    while remaining.any():
        add_pattern(_pack_longest_first(remaining), remaining.sum(), solved=False)
    return patterns


def enumerate_exact_fits(has_length: np.ndarray, max_depth: int) -> np.ndarray:
    """Return all combinations of available lengths that fill the window exactly.

    Each combination has at most ``max_depth`` lengths and is padded with zeros.
    """
    window = len(has_length) - 1
    is_usable = np.concatenate([[True], has_length[1:]])
    combinations = np.zeros((1, 0), np.int64)
    capacity = np.array([window])
    max_length = np.array([window])
    for depth_left in range(max_depth, 0, -1):
        # Lengths are non-increasing, so the next one must be at least ceil(capacity / depth_left).
        min_length = -(-capacity // depth_left)
        n_options = np.maximum(np.minimum(max_length, capacity) - min_length + 1, 0)
        parent = np.repeat(np.arange(len(capacity)), n_options)
        length = concat_ranges(min_length, n_options)
        parent = parent[is_usable[length]]
        max_length = length[is_usable[length]]
        combinations = np.column_stack([combinations[parent], max_length])
        capacity = capacity[parent] - max_length
    return combinations


def solve_repeats(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Solve for the non-negative repeat counts that minimize squared error against the histogram.

    Uses the Lawson-Hanson active-set method. Only the selected columns, at most one per length,
    are materialized as a matrix.
    """
    lengths_by_depth = np.ascontiguousarray(combinations.T)
    target = histogram[1:].astype(float)
    selected = np.zeros(0, np.int64)
    columns = np.zeros((len(target), 0))
    coeffs = np.zeros(0)
    error = np.inf
    while len(combinations):
        residual = target - columns @ coeffs
        gains = np.concatenate([[0.0], residual]).take(lengths_by_depth).sum(axis=0)
        gains[selected] = 0.0
        best = int(np.argmax(gains))
        if gains[best] <= TOLERANCE * target.sum() or residual @ residual >= error:
            break
        error = residual @ residual
        column = np.bincount(combinations[best], minlength=len(histogram))[1:]
        selected = np.append(selected, best)
        coeffs = np.append(coeffs, 0.0)
        columns = np.column_stack([columns, column])
        while (
            unconstrained := np.linalg.solve(columns.T @ columns, columns.T @ target)
        ).min() < 0:
            # Step towards the unconstrained solution until a coefficient hits 0; drop that column.
            negative = np.flatnonzero(unconstrained < 0)
            steps = coeffs[negative] / (coeffs[negative] - unconstrained[negative])
            keep_mask = np.arange(len(selected)) != negative[np.argmin(steps)]
            coeffs = np.maximum(coeffs + steps.min() * (unconstrained - coeffs), 0.0)[
                keep_mask
            ]
            selected = selected[keep_mask]
            columns = columns[:, keep_mask]
        coeffs = unconstrained
    repeats = np.zeros(len(combinations))
    repeats[selected] = coeffs
    return repeats


def _pack_longest_first(remaining: np.ndarray) -> Counter:
    """Greedily fill one sequence by repeatedly adding the longest remaining chunk that fits."""
    chunks, capacity = Counter(), len(remaining) - 1
    for length in np.flatnonzero(remaining)[::-1].tolist():
        if length <= capacity:
            chunks[length] = int(min(remaining[length], capacity // length))
            capacity -= chunks[length] * length
    return chunks
