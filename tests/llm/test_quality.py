"""Test the quality classifier on synthetic low-quality text and on held-out labels."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import col

from pantrylens.llm import queries
from pantrylens.llm.frames import collect_training_sample
from pantrylens.llm.quality import _TextFeatures, score_quality, train_quality_model
from tests.llm.support import (
    edge_case_texts,
    prose,
    make_texts_df,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_same_rows, create_dataframe, collect_rows

LABELLED_SCHEMA = "text string, label int"


def generate_labelled_examples(seed: int, count: int) -> list[tuple[str, int]]:
    # Negative examples are synthetic text, deliberately corrupted in one of three ways.
    rng, rows = random.Random(seed), []
    for _ in range(count):
        text = prose(rng, rng.randint(30, 90))
        corrupted = [text.upper(), text.replace(" ", "$$ "), f"{prose(rng, 4)} " * 15]
        rows += [(prose(rng, rng.randint(30, 90)), 1), (rng.choice(corrupted), 0)]
    return rows


def reference_score(model, text: str | None) -> float:
    """Score the mean of the word, trigram and end-of-text embeddings, hashing with Python ints."""
    base = 0x9E3779B97F4A7C15
    modulus = 1 << 64
    embeddings = model.embeddings.astype(float)

    def hash_to_bucket(value: int) -> int:
        for shift, factor in [
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ]:
            value = (value ^ value >> shift) * factor % modulus
        return (value >> 46) + 1

    def ngram_to_bucket(ngram: str) -> int:
        powers = enumerate(reversed(ngram), 1)
        return (
            sum((ord(char) + 1) * base**power for power, char in powers) % modulus >> 46
        ) + 1

    words = split_words(text)
    vectors = [embeddings[-1]]
    seen = set()
    hashes = [xxhash.xxh3_64_intdigest(word.encode()) for word in words]
    for word, word_hash in zip(words, hashes):
        ngrams = [
            f" {word} "[i : i + n]
            for n in (1, 2, 3, 4)
            for i in range(len(word) + 3 - n)
        ]
        vectors.append(
            embeddings[[hash_to_bucket(word_hash), *map(ngram_to_bucket, ngrams)]].mean(
                axis=0
            )
        )
    for trigram in zip(hashes, hashes[1:], hashes[2:]):
        bucket = hash_to_bucket(
            ((trigram[0] * base + trigram[1]) * base + trigram[2]) % modulus
        )
        vectors.append(
            embeddings[-2 if trigram in seen or trigram[0] == trigram[1] else bucket]
        )
        seen.add(trigram)
    exp_logits = np.exp(np.mean(vectors, axis=0) @ model.output + model.bias)
    return exp_logits[1] / exp_logits.sum()


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [(None, 0), ("no label", None), ("another label", 7)]
    return train_quality_model(
        create_dataframe(
            spark, generate_labelled_examples(0, 100) + edge_cases, LABELLED_SCHEMA
        )
    )


def test_classifies_unseen_examples_accurately(spark, model):
    scored = collect_rows(
        score_quality(
            create_dataframe(
                spark, generate_labelled_examples(1, 100), LABELLED_SCHEMA
            ),
            model,
        )
    )
    assert np.mean([(score >= 0.5) == label for _, label, score in scored]) >= 0.98


def test_scores_are_softmax_of_mean_embedding(spark, model):
    rows = edge_case_texts(random.Random(2))
    docs_df = with_clashing_columns(make_texts_df(spark, rows))
    scored_df = score_quality(docs_df, model)
    assert sorted(scored_df.columns) == sorted(docs_df.columns)

    actual = sorted(collect_rows(scored_df["text", "score"]), key=repr)
    assert [text for text, _ in actual] == sorted([text for _, text in rows], key=repr)
    for text, score in actual:
        features, weights = _TextFeatures(pa.array([text], pa.string())).weights(0)
        exp_logits = np.exp(
            weights @ model.embeddings[features] @ model.output + model.bias
        )
        assert weights.sum() == pytest.approx(1, abs=1e-4)
        assert score == pytest.approx(exp_logits[1] / exp_logits.sum(), abs=1e-4)


def test_scores_match_reference_implementation(spark, model):
    texts = [
        None,
        "",
        "é",
        "a a b a a b 語",
        *[text for text, _ in generate_labelled_examples(3, 8)],
    ]
    for _, text, score in collect_rows(
        score_quality(make_texts_df(spark, enumerate(texts)), model)
    ):
        assert score == pytest.approx(reference_score(model, text), rel=1e-6)


def test_sampling_continues_after_text_exceeds_size_budget(spark):
    rows = [(f"short {i:03d}", 1) for i in range(100)] + [
        (letter * 4000, 0) for letter in "abc"
    ]
    sample = collect_training_sample(
        create_dataframe(spark, rows, LABELLED_SCHEMA), "text", 200, 5000
    )
    assert sorted(sample["label"].to_pylist()) == [0] + [1] * 100


def test_scoring_and_training_handle_empty_input(spark, model):
    assert not collect_rows(score_quality(make_texts_df(spark, []), model))
    untrained_model = train_quality_model(create_dataframe(spark, [], LABELLED_SCHEMA))
    assert_same_rows(
        score_quality(make_texts_df(spark, [(1, "a")]), untrained_model),
        [(1, "a", 0.5)],
    )


def test_training_sample_is_bounded_and_deterministic(spark):
    labelled_df = create_dataframe(
        spark,
        [(f"{i:010d}", 1) for i in range(100)] * 2 + [("x" * 999, 0)],
        LABELLED_SCHEMA,
    )
    assert len(collect_training_sample(labelled_df, "text", 30, 500)) == 30
    assert len(collect_training_sample(labelled_df, "text", 999, 500)) == 50
    assert len(collect_training_sample(labelled_df, "text", 999, 9999)) == 101
    samples = [
        collect_training_sample(labelled_df.repartition(count), "text", 30, 500)
        for count in (1, 4)
    ]
    assert samples[0] == samples[1]


def test_query_is_accurate_and_does_not_leak_held_out_labels(spark, sample, tmp_path):
    docs_df, labels_df = (
        spark.read.parquet(f"{sample}/{t}.parquet") for t in ("documents", "labels")
    )
    true_labels, actual = dict(
        collect_rows(labels_df["doc_id", "quality"])
    ), queries.quality_scores(spark, sample)
    actual = collect_rows(actual)
    assert len(actual) == docs_df.count()
    for doc_id, held_out, score, predicted in actual:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    eval_pairs = [
        (true_labels[row[0]], row[3])
        for row in actual
        if row[1] and row[0] in true_labels
    ]
    n_errors = sum(label != predicted for label, predicted in eval_pairs)
    assert n_errors <= 0.5 * sum(label == 0 for label, _ in eval_pairs)

    held_out_flag = col("doc_id").isin([row[0] for row in actual if row[1]]).cast("int")
    flipped_df = labels_df.withColumn(
        "quality", col("quality").bitwiseXOR(held_out_flag)
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(queries.quality_scores(spark, tmp_path), actual)
