"""Select documents that resemble a target corpus using importance resampling.

Based on Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). Word
n-grams are hashed into buckets and counted over both corpora in full. A bucket's gain is the log
ratio of its smoothed relative frequencies, so a single array of gains can score any document.
Adding Gumbel noise and taking the top scores samples without replacement (Gumbel top-k);
:mod:`pantrylens.llm.radix_sort` does the ranking.

Gains, weights and scores are fixed-point integers scaled by 1000, so results do not depend on
summation order.
"""

import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    floor,
    lit,
    ln,
    sha2,
    substring,
    when,
)

from pantrylens.llm.arrays import lengths_to_offsets, concat_ranges, sum_rows
from pantrylens.llm.frames import (
    join_with_size_hint,
    iter_slices,
    with_computed_columns,
)
from pantrylens.llm.radix_sort import with_radix_rank
from pantrylens.llm.words import Words
from pantrylens.llm.workers import map_batches
from pantrylens.sources.scratch import materialize

# Translation table for UTF-8 bytes: lowercases A-Z and maps non-alphanumeric ASCII to a space.
_NORMALIZATION_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)
).lower()


@dataclass(frozen=True)
class HashedNgrams:
    """N-grams of 1 to ``longest`` words, space-joined and hashed with CRC-32 into ``buckets``.

    Words consist of digits, letters and any non-ASCII characters. Only A-Z are lowercased.
    """

    longest: int = 1
    buckets: int = 10_000

    def __post_init__(self):
        if min(self.longest, self.buckets) < 1:
            raise ValueError("longest and buckets must be at least 1")

    def of(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the bucket ids and per-text offsets for each n-gram order, unigrams first."""
        raw_texts = texts.fill_null("").cast(pa.large_binary()).to_pylist()
        normalized = pa.array(
            [text.translate(_NORMALIZATION_TABLE) for text in raw_texts], pa.binary()
        )
        words = Words.of(normalized.view(pa.string()))
        yield self._buckets(words.distinct)[words.codes], words.bounds
        for order in range(2, self.longest + 1):
            counts = np.maximum(words.lengths - order + 1, 0)
            starts = concat_ranges(words.bounds[:-1], counts)
            tokens = [
                words.distinct.take(words.codes[starts + shift])
                for shift in range(order)
            ]
            ngrams = pc.binary_join_element_wise(*tokens, " ").dictionary_encode()
            yield self._buckets(ngrams.dictionary)[
                ngrams.indices.to_numpy()
            ], lengths_to_offsets(counts)

    def count(self, docs: DataFrame) -> np.ndarray:
        """Count the n-grams of all texts by bucket. Each task emits at most one row per bucket."""

        def count_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(self.buckets, np.int64)
            for batch in batches:
                for row_slice in iter_slices(batch["text"]):
                    for buckets, _ in self.of(batch["text"][row_slice]):
                        counts += np.bincount(buckets, minlength=self.buckets)
            nonzero_buckets = np.flatnonzero(counts)
            yield pa.record_batch(
                {"bucket": nonzero_buckets, "n": counts[nonzero_buckets]}
            )

        text_df = docs.select(col("text").cast("string"))
        partial_counts_df = map_batches(text_df, count_partition, "bucket long, n long")
        buckets, totals = partial_counts_df.groupBy("bucket").sum("n").toArrow().columns
        counts = np.zeros(self.buckets, np.int64)
        counts[buckets.to_numpy()] = totals.to_numpy()
        return counts

    def _buckets(self, ngrams: pa.Array) -> np.ndarray:
        ngram_bytes = ngrams.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return (
            np.fromiter(map(zlib.crc32, ngram_bytes), np.int64, len(ngram_bytes))
            % self.buckets
        )


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log-likelihood ratios of the target to the source corpus, scaled by 1000."""

    features: HashedNgrams
    gains: np.ndarray


def fit_importance_model(
    docs: DataFrame, target: DataFrame, features: HashedNgrams = HashedNgrams()
) -> ImportanceModel:
    """Fit bucket gains on the ``text`` of all ``docs`` and ``target`` rows, with add-one smoothing.

    Null texts have no features, and duplicate rows are each counted. An empty DataFrame gives a
    uniform distribution.
    """
    source_counts, target_counts = (
        features.count(df).astype(float) + 1 for df in (docs, target)
    )
    ratios = target_counts * source_counts.sum() / (source_counts * target_counts.sum())
    return ImportanceModel(
        features, np.array([math.floor(1000 * math.log(r)) for r in ratios])
    )


def with_importance_weights(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight`` (the mean feature gain, rounded down).

    Null or empty texts get weight 0, and long texts are not truncated. Every row is returned. Other
    columns are preserved, but any with the same name as an output column are replaced.
    """
    features = model.features
    gains_bc = docs.sparkSession.sparkContext.broadcast(model.gains)

    def compute_weights(texts: pa.Array) -> list:
        ngrams_by_order = list(features.of(texts))
        counts = [np.diff(offsets) for _, offsets in ngrams_by_order]
        total_gain = sum(
            sum_rows(gains_bc.value[buckets], offsets)
            for buckets, offsets in ngrams_by_order
        )
        return [counts[0], sum(counts), total_gain // np.maximum(sum(counts), 1)]

    return with_computed_columns(
        docs, "text", "n_words long, n_features long, weight long", compute_weights
    )


def rank_by_importance(
    docs: DataFrame,
    model: ImportanceModel,
    percent: float = 10,
    min_words: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` for every row.

    ``score`` is the weight plus Gumbel noise determined only by ``seed`` and ``doc_id``. Among rows
    with at least ``min_words`` words, the top ``percent`` by score are sampled, with the count
    rounded down and ties broken by the smaller id. Sampled rows are ranked from 1; all other rows
    have a null rank.

    Null or empty texts get weight 0, and long texts are not truncated. Rows with a null id have a
    null score and are excluded from sampling. Duplicate rows are each eligible and get consecutive
    ranks. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must lie between 0 and 100")
    weighted_df = with_importance_weights(
        docs.select(col("doc_id").cast("long"), "text"), model
    )
    scored_df = weighted_df.select(
        "doc_id",
        "n_features",
        "weight",
        (col("weight") + _gumbel_noise(seed)).alias("score"),
        (col("doc_id").isNotNull() & (col("n_words") >= min_words)).alias("eligible"),
    )
    scored_df = materialize(scored_df, "scores")
    eligible_df = scored_df.filter("eligible").drop("eligible")
    sample_size = math.floor(Fraction(str(percent)) * eligible_df.count() / 100)
    ranked_df = with_radix_rank(eligible_df, ["score", "doc_id"], descending=["score"])
    ranked_df = ranked_df.withColumn(
        "rank", when(col("rank") <= sample_size, col("rank"))
    )
    ineligible_df = scored_df.filter("NOT eligible").drop("eligible")
    return ranked_df.unionByName(ineligible_df, allowMissingColumns=True)


def resample_to_target(
    docs: DataFrame, model: ImportanceModel, **options: float
) -> DataFrame:
    """Return the rows whose id is sampled by :func:`rank_by_importance`, with all their columns."""
    ranked_df = rank_by_importance(docs, model, **options)
    return join_with_size_hint(
        docs, ranked_df.filter("rank IS NOT NULL").select("doc_id"), "semi"
    )


def _gumbel_noise(seed: int) -> Column:
    digest = sha2(concat(lit(f"{seed:d}:"), col("doc_id").cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return floor(-1000.0 * ln(-ln(uniform)))
