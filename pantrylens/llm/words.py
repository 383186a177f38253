"""Vectorized word splitting, sliding-window hashes and character n-grams for batches of text.

A word is a maximal run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. Computations that depend only on the word run once per distinct word.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_replace, trim

from pantrylens.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    to_list_array,
    offsets_to_row_indices,
)

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: text ``i`` is ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on whitespace. A null text has no words."""
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().dictionary_encode()
        lengths = pc.list_value_length(word_lists).fill_null(0).to_numpy()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), lengths_to_offsets(lengths)
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def distinct_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        word_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word in every text."""
        return self.distinct_hashes()[self.codes]


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse whitespace to single spaces and trim the text. Null becomes an empty string."""
    # Single spaces are already normalized, so skipping them avoids most replacements.
    collapsed = regexp_replace(
        coalesce(text, lit("")), rf"{SPACE}{{2,}}|[\x09-\x0D]", " "
    )
    return trim(collapsed)


def remove_spans(
    texts: pa.Array, span_starts: np.ndarray, span_ends: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Remove word spans from texts. ``offsets`` delimits each text's spans, sorted by position.

    A span is removed with its trailing whitespace, or its leading whitespace if it ends the text.
    """
    contents = texts.cast(pa.large_binary()).to_pylist()
    for row in np.flatnonzero(np.diff(offsets)):
        text, row_spans = contents[row], slice(*offsets[row : row + 2])
        byte_values = np.frombuffer(b" " + text, np.uint8)
        is_space = (byte_values == 0x20) | (
            (byte_values >= 0x09) & (byte_values <= 0x0D)
        )
        word_starts = np.append(
            np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text)
        )
        keep_ranges = zip(
            [0, *word_starts[span_ends[row_spans]]],
            [*word_starts[span_starts[row_spans]], len(text)],
        )
        cleaned = b"".join(text[start:end] for start, end in keep_ranges)
        contents[row] = (
            cleaned.rstrip()
            if span_ends[row_spans][-1] == len(word_starts) - 1
            else cleaned
        )
    return pa.array(contents, pa.binary()).view(pa.string())


def window_hashes(
    hashes: np.ndarray, width: int, base: np.uint64 = GOLDEN_GAMMA
) -> np.ndarray:
    """Compute a polynomial hash of the ``width`` values starting at each position, zero-padded."""
    combined = hashes.copy()
    for shift in range(1, width):
        combined *= base
        combined[:-shift] += hashes[shift:]
    return combined


def padded_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each word with a space on both sides and return the code points and per-word offsets."""
    joined = pc.binary_join(
        to_list_array(words.cast(pa.string()), [0, len(words)]), "  "
    )[0]
    padded = f" {joined.as_py()} " if len(words) else ""
    offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 2)
    return np.frombuffer(padded.encode("utf-32-le"), "<i4"), offsets


def character_ngrams(
    words: pa.Array, orders: Sequence[int], bits: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Hash the character n-grams of words padded with a space on both sides.

    Returns one array per order and the per-word character offsets. Each array holds the hash bucket
    (1 to ``2 ** bits``) of the n-gram starting at each character, or 0 if it would overrun the word.
    """
    code_points, offsets = padded_code_points(words)
    code_points = code_points.astype(np.uint64) + 1
    remaining_chars = offsets[1:][offsets_to_row_indices(offsets)] - np.arange(
        len(code_points)
    )

    buckets, combined = [], np.zeros_like(code_points)
    for order in range(1, max(orders) + 1):
        shifted = code_points[order - 1 :]
        combined[: len(shifted)] += shifted
        combined *= GOLDEN_GAMMA
        if order in orders:
            buckets.append(
                ((combined >> (64 - bits)).view(np.int64) + 1)
                * (remaining_chars >= order)
            )
    return buckets, offsets
