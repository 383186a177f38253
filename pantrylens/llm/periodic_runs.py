"""Detect periodic runs (tandem repeats) in text using multi-scale minimizers.

A run is a maximal span in which every word equals the word one period later. Short periods are
found by comparing the text with itself at each lag. That would be quadratic for longer periods, so
those are split into scales, each 1.5 times the previous one, and found by seed-and-extend:

1. Hash every word n-gram, where n is the scale's longest period, and select the smallest hash in
   each window of n-grams as its minimizer. Windows are short enough that a run of three periods
   contains both a window and its copy one period later, so both select the same n-gram.
2. An n-gram that spans a full period cannot recur at a shorter distance within the run. It is
   therefore enough to pair each minimizer with its next occurrence, giving fewer seeds than words.
3. Extend each seed in both directions by comparing the actual words.

The search finds every run and takes about ``log(n)`` passes for a text of ``n`` words. Texts are
processed within their input partition, without a shuffle.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, get, when

from pantrylens.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    run_bounds,
    mix64,
    sum_rows,
)
from pantrylens.llm.frames import with_computed_columns
from pantrylens.llm.words import Words, remove_spans

# Periods up to this length are found by direct comparison.
MAX_DIRECT_PERIOD = 8

# Bytes of text searched per slice. The arrays are scanned repeatedly, so they should fit in cache.
_SLICE_BYTES = 512 << 10

_RESULT_SCHEMA = """text string, n_words long, n_dropped long,
    runs array<struct<start: long, length: long, period: long>>"""


class PeriodicRuns(NamedTuple):
    """The runs in a batch of texts, sorted by text index, start position and period."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def collapse_periodic_runs(
    docs: DataFrame, min_words: int = 24, min_repeats: int = 3
) -> DataFrame:
    """Find all periodic runs in ``text`` and collapse each one to its first period.

    A run spans at least ``min_words`` words and at least ``min_repeats`` times its smallest period,
    and cannot be extended in either direction. Words are compared without normalization. Runs may
    overlap or nest; a word is dropped if it falls after the first period of any run.

    Returns every row with the collapsed ``text``, the original ``n_words``, ``n_dropped``, and
    ``runs`` sorted by start and period. Positions are zero-based word offsets. Whitespace in the
    retained text is preserved.

    Null, empty and short texts are returned unchanged with no runs, and long texts are not
    truncated. Results depend only on the text, so duplicate rows and null ids are preserved. Other
    columns pass through unless they share a name with an output column. Empty input produces empty
    output.
    """
    if min_repeats < 3:
        raise ValueError("min_repeats must be at least 3")

    def collapse_batch(texts: pa.Array) -> list:
        words = Words.of(texts)
        runs = find_runs(words, min_words, min_repeats)
        row_indices = np.arange(len(texts) + 1)
        text_idx, starts, ends = _get_dropped_spans(runs, words.bounds)
        span_bounds = np.searchsorted(text_idx, row_indices)
        run_structs = pa.StructArray.from_arrays(runs[1:], PeriodicRuns._fields[1:])
        return [
            remove_spans(texts, starts, ends, span_bounds),
            words.lengths,
            sum_rows(ends - starts, span_bounds),
            to_list_array(run_structs, np.searchsorted(runs.text, row_indices)),
        ]

    return with_computed_columns(
        docs, "text", _RESULT_SCHEMA, collapse_batch, _SLICE_BYTES
    )


def most_repeated_run(runs: Column | str) -> Column:
    """Return the run with the highest length-to-period ratio, or null if there are no runs.

    Ratios are compared exactly. Ties go to the first run in the array.
    """

    def pick_more_repeated(best: Column, run: Column) -> Column:
        keep_best = best["length"] * run["period"] >= run["length"] * best["period"]
        return when(keep_best, best).otherwise(run)

    return aggregate(runs, get(runs, 0), pick_more_repeated)


def find_runs(
    words: Words,
    min_words: int,
    min_repeats: int,
    max_direct_period: int = MAX_DIRECT_PERIOD,
) -> PeriodicRuns:
    """Find all runs in a batch of texts. ``max_direct_period`` does not affect the result."""
    # A unique sentinel before each text and after the last stops matches from crossing texts.
    sentinels = np.arange(len(words.bounds))
    codes = np.insert(words.codes.astype(np.int32), words.bounds, -1 - sentinels)
    sentinels += words.bounds

    scanned = (_scan_period(codes, lag) for lag in range(1, max_direct_period + 1))
    extended = (
        _extend_seeds(codes, *seeds)
        for seeds in iter_seeds_by_scale(codes, sentinels, max_direct_period)
    )
    candidates = [
        spans[:, spans[1] >= np.maximum(min_words, min_repeats * spans[2])]
        for source in (scanned, extended)
        for spans in source
    ]
    start, length, period = np.unique(np.hstack(candidates), axis=1)

    # A span can also match at multiples of its period, so keep only the smallest period.
    is_smallest = np.ones(len(start), bool)
    is_smallest[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start = start[is_smallest]
    length = length[is_smallest]
    period = period[is_smallest]
    order = np.lexsort((period, start))
    text_idx = np.searchsorted(sentinels, start[order]) - 1
    return PeriodicRuns(
        text_idx, start[order] - sentinels[text_idx] - 1, length[order], period[order]
    )


def iter_seeds_by_scale(
    codes: np.ndarray, sentinels: np.ndarray, covered_period: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield positions and distances of matching minimizers, per scale above ``covered_period``."""
    positions = np.arange(len(codes) - 1)
    sizes = np.diff(sentinels)
    hashes = mix64(codes[:-1].astype(np.uint64))
    ngram_size = 1
    while (long_enough := sizes > 3 * (min_period := covered_period + 1)).any():
        if not long_enough.all():
            keep_mask = np.repeat(long_enough, sizes)
            positions = positions[keep_mask]
            hashes = hashes[keep_mask]
            sizes = sizes[long_enough]
        covered_period = min_period * 3 // 2
        while ngram_size < covered_period:
            step = min(ngram_size, covered_period - ngram_size)
            hashes[:-step] = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
            ngram_size += step

        minimizers = find_minimizers(hashes, 2 * min_period - ngram_size + 1)
        minimizers = minimizers[np.argsort(hashes[minimizers], kind="stable")]
        starts = positions[minimizers[:-1]]
        periods = np.diff(positions[minimizers])
        is_seed = (
            (np.diff(hashes[minimizers]) == 0)
            & (periods >= min_period)
            & (periods <= covered_period)
        )
        order = np.flatnonzero(is_seed)[np.lexsort((starts[is_seed], periods[is_seed]))]
        starts, periods = starts[order], periods[order]

        # Deduplicate seeds: those with the same period and adjacent or overlapping n-grams
        # belong to the same span.
        is_first = np.ones(len(starts), bool)
        is_first[1:] = (np.diff(periods) != 0) | (np.diff(starts) > ngram_size)
        yield starts[is_first], periods[is_first]


def find_minimizers(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the distinct positions of the sliding-window minima.

    Only the upper 32 bits of each hash are compared. Ties go to the leftmost position.
    """
    minima = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return (minima[run_bounds(minima)[:-1]] & 0xFFFFFFFF).astype(np.int64)


def _scan_period(codes: np.ndarray, lag: int) -> np.ndarray:
    """Return the start, length and period of every maximal span with period ``lag``."""
    matches = np.flatnonzero(codes[:-lag] == codes[lag:])
    bounds = run_bounds(matches - np.arange(len(matches)))
    return np.stack(
        [matches[bounds[:-1]], np.diff(bounds) + lag, np.full(len(bounds) - 1, lag)]
    )


def _extend_seeds(
    codes: np.ndarray, starts: np.ndarray, periods: np.ndarray
) -> np.ndarray:
    """Return the start, length and period of the maximal span around each seed."""
    before = _count_matching_words(codes, starts - 1, periods, -1)
    after = _count_matching_words(codes, starts, periods, 1)
    return np.stack([starts - before, before + after + periods, periods])


def _count_matching_words(
    codes: np.ndarray, starts: np.ndarray, periods: np.ndarray, direction: int
) -> np.ndarray:
    """Count the consecutive words from each start that equal the word one period later.

    ``direction`` is 1 to scan forwards or -1 to scan backwards.
    """
    n_matched = np.zeros(len(starts), np.int64)
    active = np.arange(len(starts))
    stride = 8
    while len(active):
        positions = starts[active, None] + direction * (
            n_matched[active, None] + np.arange(stride)
        )
        shifted = codes.take(positions + periods[active, None], mode="clip")
        is_match = codes.take(positions, mode="clip") == shifted
        all_match = is_match.all(axis=1)
        n_matched[active] += np.where(all_match, stride, is_match.argmin(axis=1))
        active, stride = active[all_match], 2 * stride
    return n_matched


def _get_dropped_spans(
    runs: PeriodicRuns, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return text index, start and end of the merged spans after each run's first period."""
    run_starts = bounds[runs.text] + runs.text + runs.start
    order = np.argsort(run_starts + runs.period)
    drop_starts = (run_starts + runs.period)[order]
    max_ends = np.maximum.accumulate((run_starts + runs.length)[order])
    is_boundary = np.ones(len(order) + 1, bool)
    is_boundary[1:-1] = drop_starts[1:] > max_ends[:-1]
    text_idx = runs.text[order][is_boundary[:-1]]
    return (
        text_idx,
        drop_starts[is_boundary[:-1]] - bounds[text_idx] - text_idx,
        max_ends[is_boundary[1:]] - bounds[text_idx] - text_idx,
    )
