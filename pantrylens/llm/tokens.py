"""Tokenize documents with a tokenizer file from the ``tokenizers`` library."""

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from pantrylens.llm.arrays import lengths_to_offsets, concat_ranges
from pantrylens.llm.words import Words
from pantrylens.llm.workers import prepare_workers, release_memory, cache_per_stage

# Bytes of text tokenized per slice. Each slice copies the word cache, so this fits a full batch.
TOKENIZER_SLICE_BYTES = 5 << 20

# Size limit of a worker's word cache (about 55 bytes per word). The cache lives until the stage
# ends and is reset when it exceeds the limit.
WORD_CACHE_BYTES = 100 << 20

# Number of texts per tokenizer call, and number of words concatenated into one such text.
_TEXTS_PER_CALL = 64
_WORDS_PER_CHUNK = 64

# A character that rarely occurs in text and that tokenizers encode as a single token.
_DELIMITER = "\x01"

# Sample words and separators used to detect whether whitespace affects the token ids.
_PROBE_WORDS = ("A", "word's", "été,", "12", "(x)", "語")
_PROBE_SEPARATORS = (" ", "  ", "\t", "\n", "\v", "\f", "\r\n")

Encoded = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition and the end-of-document token id appended to every document."""

    definition: str
    end_id: int

    @classmethod
    def load(cls, name: str, end_id: int, folder: str | None = None) -> "Vocabulary":
        """Load the tokenizer file ``name`` from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        return cls(path.read_text(encoding="utf-8"), end_id)

    @property
    def size(self) -> int:
        """The vocabulary size, defined as the largest token id plus one."""
        return (
            max(self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values())
            + 1
        )

    def encoder(self, spark: SparkSession) -> Callable[[pa.Array], Encoded]:
        """Return an executor-side function that encodes texts as token ids and per-text offsets.

        Null texts are treated as empty. The definition is broadcast, so executors do not need the
        tokenizer file.
        """
        prepare_workers(spark)
        get_encoder = cache_per_stage(
            spark, partial(_get_worker_encoder, self.definition)
        )
        end_id = self.end_id

        def encode(texts: pa.Array) -> Encoded:
            ids, offsets = get_encoder().encode(texts)
            return np.insert(ids, offsets[1:], end_id), offsets + np.arange(
                len(offsets)
            )

        return encode


class TextEncoder:
    """Produces the same token ids as the tokenizer does on full texts, without special tokens.

    If the tokenizer ignores whitespace, a text's ids are the concatenation of its words' ids. Each
    distinct word is then encoded once and cached, which is several times faster.
    """

    def __init__(self, definition: str, max_cache_bytes: int = WORD_CACHE_BYTES):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory_bytes = max_cache_bytes
        self._memory = _WordCache()
        self._divider, _ = self._encode_each([_DELIMITER])
        self.by_word = self._drops_white_space()

    def encode(self, texts: pa.Array) -> Encoded:
        """Return the flattened token ids of all texts and the per-text offsets."""
        if not self.by_word:
            return self._encode_each(texts.fill_null("").to_pylist())
        if self._memory.bytes > self._memory_bytes:
            self._memory = _WordCache()
        # Arrow and numpy cannot reuse each other's freed memory, so their peak usage would add up.
        release_memory()
        words = Words.of(texts)
        release_memory()
        encoded_words = self._recall(words)
        release_memory()
        ids, offsets = _gather(encoded_words, words.codes)
        return ids, offsets[words.bounds]

    def _recall(self, words: Words) -> Encoded:
        """Look up the token ids of each distinct word, encoding and caching any cache misses."""
        distinct_words = words.distinct.cast(pa.string())
        hashes = words.distinct_hashes()
        indices = self._memory.find(distinct_words, hashes)
        misses = np.flatnonzero(indices < 0)
        new_words = distinct_words.take(misses)
        indices[misses] = self._memory.add(
            new_words, hashes[misses], self._encode_words(new_words)
        )
        return _gather(self._memory.encoded, indices)

    def _encode_words(self, words: pa.Array) -> Encoded:
        """Encode words in delimited chunks, because the tokenizer is slow on very short texts."""
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        chunks = [
            word_list[start : start + _WORDS_PER_CHUNK]
            for start in range(0, len(words), _WORDS_PER_CHUNK)
        ]
        ids, _ = self._encode_each(
            [f" {_DELIMITER} ".join([*chunk, ""]) for chunk in chunks]
        )
        ends = np.flatnonzero(np.isin(ids, self._divider))
        if len(self._divider) != 1 or len(ends) != len(words):
            return self._encode_each(word_list)
        return np.delete(ids, ends), np.concatenate([[0], ends - np.arange(len(ends))])

    def _encode_each(self, texts: list[str]) -> Encoded:
        encode = self._tokenizer.encode_batch_fast
        id_arrays = [
            np.array(encoding.ids, "<u4")
            for start in range(0, len(texts), _TEXTS_PER_CALL)
            for encoding in encode(
                texts[start : start + _TEXTS_PER_CALL], add_special_tokens=False
            )
        ]
        return np.concatenate([np.empty(0, "<u4"), *id_arrays]), lengths_to_offsets(
            [len(ids) for ids in id_arrays]
        )

    def _drops_white_space(self) -> bool:
        word_ids, _ = self._encode_each(list(_PROBE_WORDS))
        probe_texts = [sep + sep.join(_PROBE_WORDS) + sep for sep in _PROBE_SEPARATORS]
        return np.array_equal(
            self._encode_each(probe_texts)[0], np.tile(word_ids, len(probe_texts))
        )


class _WordCache:
    """Caches token ids by word. Lookups go by hash, then compare strings to rule out collisions."""

    def __init__(self):
        self.encoded: Encoded = (np.empty(0, "<u4"), np.zeros(1, np.int64))
        self._spellings = pa.array([], pa.string())
        self._hashes = np.empty(0, np.uint64)
        self._entries = np.empty(0, np.int32)

    @property
    def bytes(self) -> int:
        arrays = (*self.encoded, self._spellings, self._hashes, self._entries)
        return sum(array.nbytes for array in arrays)

    def find(self, words: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return each word's cache index, or -1 on a cache miss."""
        indices = np.full(len(hashes), -1)
        if len(self._hashes):
            order = np.argsort(hashes)
            indices[order] = self._entries[
                np.searchsorted(self._hashes[:-1], hashes[order])
            ]
            is_miss = pc.not_equal(self._spellings.take(indices), words)
            indices[is_miss.to_numpy(zero_copy_only=False)] = -1
        return indices

    def add(self, words: pa.Array, hashes: np.ndarray, encoded: Encoded) -> np.ndarray:
        """Add new words to the cache and return their indices."""
        indices = len(self._spellings) + np.arange(len(hashes))
        order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[order])
        self._hashes = np.insert(self._hashes, positions, hashes[order])
        self._entries = np.insert(self._entries, positions, indices[order])
        self._spellings = pa.concat_arrays([self._spellings, words])
        (ids, offsets), (new_ids, new_offsets) = self.encoded, encoded
        self.encoded = np.append(ids, new_ids), np.append(
            offsets, new_offsets[1:] + len(ids)
        )
        return indices


def _gather(encoded: Encoded, indices: np.ndarray) -> Encoded:
    ids, offsets = encoded
    starts = offsets.take(indices)
    lengths = offsets[1:].take(indices) - starts
    return ids.take(concat_ranges(starts, lengths)), lengths_to_offsets(lengths)


def _get_worker_encoder(definition: str) -> TextEncoder:
    # Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(definition)
