"""A fastText-style quality classifier based on averaged subword embeddings.

Based on Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016), and Bojanowski et
al., "Enriching Word Vectors with Subword Information" (2017). A document vector is the mean of
learned embeddings, looked up by feature hashing:

- one per word: the mean of the word's own embedding and those of its character n-grams;
- one per word trigram. Trigrams that start with a doubled word or occurred earlier in the document
  share one embedding, since a bag of features could not otherwise detect repetition;
- one end-of-text embedding, which has more weight in shorter texts.

A softmax layer maps the document vector to probabilities. The embeddings and the softmax layer are
trained jointly with stochastic gradient descent.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pantrylens.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    mix64,
    sum_rows,
)
from pantrylens.llm.frames import (
    iter_slices,
    collect_training_sample,
    with_computed_columns,
)
from pantrylens.llm.words import Words, character_ngrams, window_hashes

NGRAM_ORDERS = (1, 2, 3, 4)
WORD_NGRAM_SIZE = 3
HASH_BITS = 18

# Reserved embedding rows after the hash buckets. Row 0 is padding (no feature) and stays zero.
_REPEAT = (1 << HASH_BITS) + 1
_END = (1 << HASH_BITS) + 2

# Every example updates the output layer, so it uses a fraction of the learning rate. Clipping its
# step size keeps training stable on outlier texts.
_OUTPUT_LEARNING_RATE = 0.002
_MAX_STEP_SIZE = 0.1


@dataclass(frozen=True)
class QualityModel:
    """Feature embeddings, plus output weights and biases for labels 0 and 1."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


class _TextFeatures:
    """Hashed features for a batch of texts."""

    def __init__(self, texts: pa.Array):
        self.words = words = Words.of(texts)
        hashes = words.distinct_hashes()
        char_ngrams, self.spelling_bounds = character_ngrams(
            words.distinct, NGRAM_ORDERS, HASH_BITS
        )
        word_buckets = np.zeros_like(char_ngrams[0])
        word_buckets[self.spelling_bounds[:-1]] = _bucket(hashes)
        self.subwords = [word_buckets, *char_ngrams]
        features_per_char = sum(
            (buckets > 0).astype(np.int32) for buckets in self.subwords
        )
        self.subword_counts = sum_rows(features_per_char, self.spelling_bounds)

        ngram_counts = np.maximum(words.lengths - WORD_NGRAM_SIZE + 1, 0)
        self.run_bounds = lengths_to_offsets(ngram_counts)
        starts = concat_ranges(words.bounds[:-1], ngram_counts)
        word_ngrams = window_hashes(hashes[words.codes], WORD_NGRAM_SIZE)[starts]
        dedup_keys = pa.array(
            word_ngrams
            + offsets_to_row_indices(self.run_bounds).astype(np.uint64) * GOLDEN_GAMMA
        )
        is_new = pc.index_in(dedup_keys, value_set=dedup_keys).to_numpy() == np.arange(
            len(word_ngrams)
        )
        is_new &= words.codes[starts] != words.codes[starts + 1]
        self.runs = np.where(is_new, _bucket(word_ngrams), _REPEAT)
        self.totals = words.lengths + ngram_counts + 1

    def means(self, values: np.ndarray) -> np.ndarray:
        """Average ``values``, one scalar per feature, over the features of each text."""
        char_sums = sum(values.take(buckets) for buckets in self.subwords)
        word_means = sum_rows(char_sums, self.spelling_bounds) / self.subword_counts
        word_sums = sum_rows(word_means[self.words.codes], self.words.bounds)
        ngram_sums = sum_rows(values.take(self.runs), self.run_bounds)
        return (word_sums + ngram_sums + values[_END]) / self.totals

    def weights(self, text_idx: int) -> tuple[np.ndarray, np.ndarray]:
        """Return one text's distinct feature ids and their weights in the mean."""
        codes = self.words.codes[slice(*self.words.bounds[text_idx : text_idx + 2])]
        words, word_counts = np.unique(codes, return_counts=True)
        lengths = self.spelling_bounds[words + 1] - self.spelling_bounds[words]
        char_indices = concat_ranges(self.spelling_bounds[words], lengths)
        subword_weights = np.repeat(word_counts / self.subword_counts[words], lengths)
        word_ngrams = self.runs[slice(*self.run_bounds[text_idx : text_idx + 2])]
        raw_ids = np.concatenate(
            [*[buckets[char_indices] for buckets in self.subwords], word_ngrams, [_END]]
        )
        raw_weights = np.concatenate(
            [*[subword_weights] * len(self.subwords), np.ones(len(word_ngrams) + 1)]
        )
        feature_ids, inverse = np.unique(
            raw_ids[raw_ids > 0].astype(np.int32), return_inverse=True
        )
        weights = np.bincount(inverse, raw_weights[raw_ids > 0]) / self.totals[text_idx]
        return feature_ids, weights.astype(np.float32)


def train_quality_model(
    examples: DataFrame,
    max_rows: int = 10_000,
    max_bytes: int = 16 << 20,
    dimension: int = 8,
    steps: int = 12_000,
    learning_rate: float = 16.0,
    seed: int = 0,
) -> QualityModel:
    """Train a binary classifier that predicts ``label`` (0 or 1) from the full ``text``.

    Runs ``steps`` single-example updates on a deterministic random sample of at most ``max_rows``
    rows and ``max_bytes`` of text. Rows with any other label, including null, are filtered out,
    null text is treated as empty, and rows are deduplicated. With no examples, every score is 0.5.
    """
    labelled_df = examples.filter(col("label").isin(0, 1))
    labelled_df = labelled_df.select(
        col("text").cast("string"), col("label").cast("int")
    )
    sample = collect_training_sample(labelled_df, "text", max_rows, max_bytes)
    texts = sample["text"].combine_chunks()
    labels = sample["label"].to_numpy()
    inputs = []
    for rows in iter_slices(texts):
        features = _TextFeatures(texts[rows])
        inputs += [
            features.weights(text_idx) for text_idx in range(rows.stop - rows.start)
        ]

    rng = np.random.default_rng(seed)
    embeddings = np.zeros((_END + 1, dimension), np.float32)
    output = rng.standard_normal((dimension, 2))
    bias = np.zeros(2)
    epochs = [
        rng.permutation(len(inputs)) for _ in range(0, steps, max(len(inputs), 1))
    ]
    for step, example_idx in enumerate(np.concatenate(epochs)[:steps]):
        lr = learning_rate * (1 - step / steps)
        features, weights = inputs[example_idx]
        vectors = embeddings.take(features, axis=0)
        hidden = weights @ vectors
        logits = hidden @ output + bias
        error = np.exp(logits - np.logaddexp(*logits)) - np.eye(2)[labels[example_idx]]
        embeddings[features] = vectors - np.outer(
            weights, (lr * output @ error).astype("f4")
        )
        update = np.outer(hidden, error) * lr * _OUTPUT_LEARNING_RATE
        output -= update / max(np.linalg.norm(update) / _MAX_STEP_SIZE, 1.0)
        bias -= error * lr * _OUTPUT_LEARNING_RATE
    return QualityModel(embeddings, output, bias)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the predicted probability that ``text`` has label 1.

    Null or blank texts are scored from the end-of-text embedding alone, and long texts are not
    truncated. Scores depend only on the text, and all rows are returned, including duplicates.
    Other columns pass through, except an existing ``score``. Empty input produces empty output.
    """
    # Averaging commutes with the output layer, so only one scalar per feature is broadcast.
    logit_weights = model.output[:, 1] - model.output[:, 0]
    broadcast_logits = docs.sparkSession.sparkContext.broadcast(
        model.embeddings @ logit_weights
    )
    bias = model.bias[1] - model.bias[0]

    def score_batch(texts: pa.Array) -> list:
        return [
            np.exp(
                -np.logaddexp(
                    0, -_TextFeatures(texts).means(broadcast_logits.value) - bias
                )
            )
        ]

    return with_computed_columns(docs, "text", "score double", score_batch)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (mix64(hashes) >> (64 - HASH_BITS)).astype(np.int64) + 1
