"""Language identification that models each document as a mixture of languages.

Based on Lui, Lau and Baldwin, "Automatic Detection and Language Identification of Multilingual
Documents" (2014). Each word is generated by one language, with a likelihood given by its character
n-grams. Expectation-maximisation (EM) estimates the document's mixture proportions, and a language
is added to the mixture only if it improves the log likelihood by more than a penalty.

All languages assign the same small baseline probability to an unseen n-gram. Only ratios between
languages matter, so the model stores just the lifts over that baseline and can be trained on any
number of languages. Words whose letters are too rare in every language are assigned to none.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct

from pantrylens.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    concat_ranges,
    sum_rows,
)
from pantrylens.llm.frames import SLICE_BYTES, iter_slices, with_computed_columns
from pantrylens.llm.words import Words, character_ngrams, padded_code_points
from pantrylens.llm.workers import map_batches

UNDETERMINED_LANGUAGE = "und"

NGRAM_ORDERS = (1, 2, 3, 4)
HASH_BITS = 18

# Weight for interpolating each language's n-gram distribution with the mean over all languages.
SMOOTHING_WEIGHT = 0.01

# Floor on a word's likelihood relative to its best language, so that no single word dominates.
MIN_LIKELIHOOD = 1e-4

# Minimum relative frequency a letter needs in at least one language to be part of the alphabet.
MIN_LETTER_SHARE = 1e-5

# EM has converged for a document when no proportion changes by more than this.
TOLERANCE = 1e-3

# Bucket 0 is reserved for "no n-gram".
_NUM_BUCKETS = (1 << HASH_BITS) + 1

# A task flushes its counters once it holds more than this many languages, at 2 MB each.
_LANGUAGE_BATCH_SIZE = 16

_RESULT_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """A sparse (CSR) matrix of log-probability ``lifts`` by n-gram bucket and language.

    The entries for bucket ``b`` lie between ``bounds[b]`` and ``bounds[b + 1]``, and ``speakers``
    holds the language index of each entry. A language takes 8 bytes per observed bucket, so at most
    2 MB regardless of corpus size. ``alphabet`` holds the code points of the known letters.
    """

    languages: tuple[str, ...]
    bounds: np.ndarray
    speakers: np.ndarray
    lifts: np.ndarray
    alphabet: np.ndarray

    def word_likelihoods(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return relative likelihoods by language and valid word, per-text offsets, and coverage.

        A word is valid if it has letters and at least half of them are in the alphabet. Coverage is
        the fraction of each text's letter-containing words that are valid.
        """
        words = Words.of(texts)
        letters, has_letter = _letters(words)
        code_points, offsets = padded_code_points(letters)
        votes = np.where(np.isin(code_points, self.alphabet, kind="table"), 1, -1) * (
            code_points != 0x20
        )
        is_valid = (has_letter & (sum_rows(votes, offsets) >= 0))[words.codes]

        # All n-gram orders cover the same characters, so their scores are averaged.
        buckets_by_order, _ = character_ngrams(letters, NGRAM_ORDERS, HASH_BITS)
        scores = sum_rows(self._summed_lifts(buckets_by_order), offsets).T / len(
            NGRAM_ORDERS
        )
        likelihoods = np.exp(scores - scores.max(axis=0)) + np.float32(MIN_LIKELIHOOD)
        valid_offsets = lengths_to_offsets(is_valid)[words.bounds]
        alpha_word_counts = np.diff(
            lengths_to_offsets(has_letter[words.codes])[words.bounds]
        )
        coverage = np.diff(valid_offsets) / np.maximum(alpha_word_counts, 1)
        return likelihoods.take(words.codes[is_valid], axis=1), valid_offsets, coverage

    def _summed_lifts(self, buckets_by_order: list[np.ndarray]) -> np.ndarray:
        """Sum the lifts by character and language, densifying only the buckets that occur."""
        is_present = np.zeros(_NUM_BUCKETS, bool)
        for buckets in buckets_by_order:
            is_present[buckets] = True
        used_buckets = np.flatnonzero(is_present)
        bucket_to_row = np.cumsum(is_present) - 1
        sizes = self.bounds[used_buckets + 1] - self.bounds[used_buckets]
        entries = concat_ranges(self.bounds[used_buckets], sizes)
        matrix = np.zeros((len(used_buckets), len(self.languages)), np.float32)
        matrix[
            np.repeat(np.arange(len(used_buckets)), sizes), self.speakers[entries]
        ] = self.lifts[entries]
        return sum(
            matrix.take(bucket_to_row.take(buckets), axis=0)
            for buckets in buckets_by_order
        )


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a model from the n-gram and letter counts of every full ``text``, grouped by ``lang``.

    Rows with a null in either column or with no letters are ignored; duplicate rows are each
    counted. Empty input produces a model with no languages.
    """
    labelled_df = docs.select(
        col("lang").cast("string"), col("text").cast("string")
    ).dropna()
    partial_counts_df = map_batches(
        labelled_df, _count_features, "lang string, feature int, count double"
    )
    totals_df = partial_counts_df.groupBy("lang", "feature").agg(
        F.sum("count").alias("count")
    )
    feature_counts = sort_array(collect_list(struct("feature", "count"))).alias(
        "listed"
    )
    table = (
        totals_df.groupBy("lang")
        .agg(feature_counts)
        .select("lang", "listed.feature", "listed.count")
    )
    table = table.toArrow().sort_by("lang")

    languages = tuple(table["lang"].to_pylist())
    features, counts = (
        pc.list_flatten(table[name]).to_numpy() for name in ("feature", "count")
    )
    sizes = pc.list_value_length(table["feature"]).to_numpy()
    lang_ids = np.repeat(np.arange(len(languages), dtype=np.int32), sizes)
    is_letter = features < 0
    group_ids = 2 * lang_ids + is_letter
    freqs = counts / np.bincount(group_ids, counts)[group_ids]
    alphabet = np.unique(-features[is_letter & (freqs >= MIN_LETTER_SHARE)])

    ngram_indices = np.argsort(features, kind="stable")[is_letter.sum() :]
    buckets = features[ngram_indices]
    freqs = freqs[ngram_indices]
    background = (
        np.bincount(buckets, freqs)[buckets] / max(len(languages), 1) + 1 / _NUM_BUCKETS
    )
    lifts = np.log1p(
        (1 - SMOOTHING_WEIGHT) * freqs / (SMOOTHING_WEIGHT * background / 2)
    ).astype(np.float32)
    offsets = np.searchsorted(buckets, np.arange(_NUM_BUCKETS + 1))
    return LanguageModel(languages, offsets, lang_ids[ngram_indices], lifts, alphabet)


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 2.0
) -> DataFrame:
    """Add the ``languages`` of each ``text`` with their shares of its words, in descending order.

    ``lang_pred`` is the top language and ``score`` is its share. Each additional language must
    improve the log likelihood by ``penalty`` times the log of the word count. Ties are broken by
    language name. Words in an unknown script count towards no language, so for a text with only
    such words all languages tie at a score of 0 and ``languages`` is empty.

    If a text is null or has no letters, or the model has no languages, the result is ``und`` with
    score 0 and no languages. Long texts are not truncated. Every row is returned, including
    duplicates, and its result depends only on its own text. Other columns are preserved, but any
    with the same name as an output column are replaced. Empty input produces empty output.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def identify_batch(texts: pa.Array) -> list:
        lang_names = pa.array(model_bc.value.languages or [UNDETERMINED_LANGUAGE])
        shares = np.zeros((len(texts), 1))
        if model_bc.value.languages:
            likelihoods, offsets, coverage = model_bc.value.word_likelihoods(texts)
            shares = select_mixtures(likelihoods, offsets, penalty) * coverage[:, None]
        order = np.argsort(-shares, axis=1, kind="stable")
        shares = np.take_along_axis(shares, order, axis=1)
        is_detected = shares > 0
        components = pa.StructArray.from_arrays(
            [lang_names.take(order[is_detected]), pa.array(shares[is_detected])],
            ["lang", "share"],
        )
        mixtures = to_list_array(
            components, lengths_to_offsets(is_detected.sum(axis=1))
        )
        top_lang = pc.if_else(
            _has_letter(texts), lang_names.take(order[:, 0]), UNDETERMINED_LANGUAGE
        )
        return [top_lang, pa.array(shares[:, 0]), mixtures]

    slice_bytes = 8 * SLICE_BYTES // max(len(model.languages), 8)
    return with_computed_columns(
        docs, "text", _RESULT_SCHEMA, identify_batch, slice_bytes
    )


def select_mixtures(
    likelihoods: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return each document's proportions for its best language set, or zeros if it has no words.

    The candidate sets are the best single language, followed by the top two, three and so on from
    a fit over all languages. That full fit also gives an upper bound on the log likelihood, which
    is used to prune larger sets.
    """
    n_languages = len(likelihoods)
    lengths = np.diff(offsets)
    doc_indices = np.flatnonzero(lengths)
    language_cost = penalty * np.log(lengths[doc_indices] + 1)

    single_scores = sum_rows(np.log(likelihoods).T, offsets)[doc_indices].astype(float)
    best_shares = np.eye(n_languages)[single_scores.argmax(axis=1)]
    best_score = single_scores.max(axis=1)
    full_shares, upper_bound = _fit_mixture_em(
        likelihoods, offsets, doc_indices, np.ones((len(doc_indices), n_languages))
    )
    ranks = np.argsort(np.argsort(-full_shares, axis=1, kind="stable"), axis=1)
    for n_extra in range(1, n_languages):
        candidates = np.flatnonzero(upper_bound - n_extra * language_cost > best_score)
        if not len(candidates):
            break
        initial_shares = full_shares[candidates] * (ranks[candidates] <= n_extra)
        shares, score = _fit_mixture_em(
            likelihoods, offsets, doc_indices[candidates], initial_shares
        )
        score -= n_extra * language_cost[candidates]
        improved = score > best_score[candidates]
        best_shares[candidates[improved]], best_score[candidates[improved]] = (
            shares[improved],
            score[improved],
        )

    mixtures = np.zeros((len(lengths), n_languages))
    mixtures[doc_indices] = best_shares
    return mixtures


def _fit_mixture_em(
    likelihoods: np.ndarray,
    offsets: np.ndarray,
    doc_indices: np.ndarray,
    initial_shares: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM from ``initial_shares`` and return each document's proportions and log likelihood."""
    shares = initial_shares / initial_shares.sum(axis=1, keepdims=True)
    log_likelihood = np.zeros(len(doc_indices))
    active = np.arange(len(doc_indices))
    lengths = np.diff(offsets)[doc_indices]
    word_likelihoods = likelihoods.take(
        concat_ranges(offsets[doc_indices], lengths), axis=1
    )
    while len(active):
        starts = lengths_to_offsets(lengths)[:-1]
        posterior = (
            np.repeat(shares[active].T.astype(np.float32), lengths, axis=1)
            * word_likelihoods
        )
        marginal = posterior.sum(axis=0)
        posterior /= marginal
        expected_counts = np.add.reduceat(posterior, starts, axis=1).T.astype(float)
        new_shares = expected_counts / expected_counts.sum(axis=1, keepdims=True)
        unconverged = np.abs(new_shares - shares[active]).max(axis=1) > TOLERANCE
        shares[active] = new_shares
        if not unconverged.all():
            log_likelihood[active] = np.add.reduceat(np.log(marginal), starts)
            word_likelihoods = word_likelihoods.compress(
                np.repeat(unconverged, lengths), axis=1
            )
            active = active[unconverged]
            lengths = lengths[unconverged]
    return shares, log_likelihood


def _has_letter(texts: pa.Array) -> np.ndarray:
    return (
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )


def _letters(words: Words) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct words, lowercased with non-letters as spaces, and a has-letter mask."""
    letters = pc.replace_substring_regex(
        pc.utf8_lower(words.distinct), r"[^\pL\pM]+", " "
    )
    letters = pc.ascii_trim_whitespace(letters)
    return letters, _has_letter(letters)


class _FeatureCounter:
    """Per-task feature counts for one language. A letter's feature id is its negated code point."""

    def __init__(self):
        self._ngrams = np.zeros(_NUM_BUCKETS)
        self._letters = np.zeros(0x21)

    def add(self, texts: pa.Array) -> None:
        words = Words.of(texts)
        letters, has_letter = _letters(words)
        code_points, offsets = padded_code_points(letters)
        word_counts = np.bincount(words.codes, minlength=len(has_letter)) * has_letter
        weights = np.repeat(word_counts.astype(float), np.diff(offsets))
        for buckets in character_ngrams(letters, NGRAM_ORDERS, HASH_BITS)[0]:
            np.add.at(self._ngrams, buckets, weights)
        letter_counts = np.bincount(code_points, weights, len(self._letters)).astype(
            float
        )
        letter_counts[: len(self._letters)] += self._letters
        self._letters = letter_counts

    def rows(self, lang: str) -> pa.RecordBatch:
        self._ngrams[0] = self._letters[0x20] = 0
        ngrams = np.flatnonzero(self._ngrams)
        letters = np.flatnonzero(self._letters)
        return pa.record_batch(
            {
                "lang": pa.repeat(
                    pa.scalar(lang, pa.string()), len(ngrams) + len(letters)
                ),
                "feature": np.append(ngrams, -letters).astype(np.int32),
                "count": np.append(self._ngrams[ngrams], self._letters[letters]),
            }
        )


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counters = defaultdict(_FeatureCounter)
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for row_slice in iter_slices(texts):
                counters[lang.as_py()].add(texts[row_slice])
            if len(counters) > _LANGUAGE_BATCH_SIZE:
                yield from (counter.rows(name) for name, counter in counters.items())
                counters.clear()
    yield from (counter.rows(name) for name, counter in counters.items())
