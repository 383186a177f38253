"""Test language detection and shares on synthetic languages, and accuracy on held-out documents."""

import math
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from pantrylens.llm import queries
from pantrylens.llm.language import (
    identify_languages,
    select_mixtures,
    train_language_model,
)
from tests.llm.support import (
    SYLLABLES,
    edge_case_texts,
    prose,
    make_texts_df,
    with_clashing_columns,
)
from tests.support import assert_same_rows, create_dataframe, collect_rows

LABELLED_SCHEMA = "text string, lang string"


def word_ngrams(word: str) -> list[str]:
    return [
        f" {word} "[i : i + n] for n in (1, 2, 3, 4) for i in range(len(word) + 3 - n)
    ]


def reference_likelihoods(examples, text: str) -> np.ndarray:
    """Return a language-by-word likelihood matrix from smoothed n-gram counts, without hashing."""
    counts = {lang: Counter() for lang in sorted({lang for _, lang in examples})}
    for example, lang in examples:
        counts[lang].update(
            ngram for word in example.split() for ngram in word_ngrams(word)
        )
    totals = np.array([lang_counts.total() for lang_counts in counts.values()])
    columns = []
    for word in text.split():
        frequencies = (
            np.array(
                [
                    [lang_counts[g] for lang_counts in counts.values()]
                    for g in word_ngrams(word)
                ]
            )
            / totals
        )
        background = frequencies.mean(axis=1, keepdims=True) + 2.0**-18
        scores = np.log(0.99 * frequencies + 0.01 * background / 2).sum(axis=0) / 4
        columns.append(np.exp(scores - scores.max()) + 1e-4)
    return np.array(columns).T


def brute_force_best_subset(
    likelihoods: np.ndarray, penalty: float = 2.0
) -> np.ndarray:
    n_languages, n_words = likelihoods.shape
    fits = []
    for size in range(1, n_languages + 1):
        for subset in combinations(range(n_languages), size):
            shares = np.isin(range(n_languages), subset) / size
            for _ in range(200):
                shares = (shares[:, None] * likelihoods / (shares @ likelihoods)).mean(
                    axis=1
                )
            complexity_penalty = (size - 1) * penalty * math.log(n_words + 1)
            fits.append(
                (np.log(shares @ likelihoods).sum() - complexity_penalty, shares)
            )
    return max(fits, key=lambda fit: fit[0])[1]


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(0)
    return [(prose(rng, 100, lang), lang) for lang in [*SYLLABLES, *["aa"] * 8] * 5]


@pytest.fixture(scope="module")
def model(spark, examples):
    invalid_examples = [
        (None, "aa"),
        ("sch ber", None),
        ("12 34 !", "digits"),
        ("", "empty"),
    ]
    return train_language_model(
        create_dataframe(spark, examples + invalid_examples, LABELLED_SCHEMA)
    )


def test_results_match_reference_likelihoods_and_brute_force_subset_search(
    spark, examples, model
):
    rng = random.Random(4)
    word_counts = [
        [rng.choice([0, 1, 2, 5, 40, 150]) for _ in SYLLABLES] for _ in range(40)
    ]
    texts = [
        " ".join(map(prose, [rng] * 3, counts, SYLLABLES))
        for counts in word_counts
        if any(counts)
    ]
    result_df = identify_languages(make_texts_df(spark, enumerate(texts)), model)
    for _, text, _, _, languages in collect_rows(result_df):
        expected_likelihoods = reference_likelihoods(examples, text)
        assert model.word_likelihoods(pa.array([text]))[0] == pytest.approx(
            expected_likelihoods, abs=0.01
        )
        expected_shares = zip(
            model.languages, brute_force_best_subset(expected_likelihoods)
        )
        shares = {entry["lang"]: entry["share"] for entry in languages}
        assert shares == pytest.approx(
            {lang: share for lang, share in expected_shares if share}, abs=0.005
        )


def test_selects_best_language_subset_for_ambiguous_words():
    rng, documents = np.random.default_rng(5), []
    for _ in range(25):
        word_langs = rng.choice(5, rng.integers(5, 200), p=rng.dirichlet([0.4] * 5))
        documents.append(
            np.exp(
                rng.normal(0, 1.5, (5, len(word_langs))) + 4 * np.eye(5)[:, word_langs]
            )
        )
    offsets = np.cumsum([0, *[document.shape[1] for document in documents]])
    actual = select_mixtures(np.hstack(documents).astype(np.float32), offsets, 2.0)
    expected = np.array([brute_force_best_subset(document) for document in documents])
    assert np.array_equal(actual > 0, expected > 0) and actual == pytest.approx(
        expected, abs=0.01
    )


def test_language_ties_are_broken_alphabetically(spark):
    text = prose(random.Random(6), 80)
    tied_model = train_language_model(
        create_dataframe(
            spark, [(text, "yy"), (text, "xx"), ("да", "cc")], LABELLED_SCHEMA
        )
    )
    prediction = identify_languages(
        make_texts_df(spark, [(1, text)]), tied_model
    ).first()
    assert (prediction.lang_pred, prediction.score, len(prediction.languages)) == (
        "xx",
        1.0,
        1,
    )


def test_words_in_unseen_script_are_not_attributed_to_any_language(spark, model):
    texts = ["καλή μέρα 語", f"{prose(random.Random(7), 10, 'bb')} 42 {'λόγος ' * 30}"]
    result_df = identify_languages(make_texts_df(spark, enumerate(texts)), model).drop(
        "text"
    )
    assert_same_rows(
        result_df,
        [(0, "aa", 0.0, []), (1, "bb", 0.25, [{"lang": "bb", "share": 0.25}])],
    )


def test_model_stays_small_and_accurate_with_300_languages(spark):
    rng = random.Random(8)
    letters = "abcdefghijklmnopqrstuvwxyz"
    lang_codes = [f"l{i:03d}" for i in range(300)]
    syllables = {
        lang: ["".join(rng.sample(letters, 3)) for _ in range(8)] for lang in lang_codes
    }

    def make_docs_df(n_words: int):
        rows = [
            (
                " ".join(
                    "".join(rng.choices(lang_syllables, k=2)) for _ in range(n_words)
                ),
                lang,
            )
            for lang, lang_syllables in syllables.items()
        ]
        return create_dataframe(spark, rows, LABELLED_SCHEMA)

    multilingual_model = train_language_model(
        make_docs_df(60).union(make_docs_df(60)).coalesce(2)
    )
    predictions = collect_rows(
        identify_languages(make_docs_df(20), multilingual_model)["lang", "lang_pred"]
    )
    assert len(predictions) == 300 and all(
        lang == predicted for lang, predicted in predictions
    )
    assert (
        multilingual_model.lifts.nbytes + multilingual_model.speakers.nbytes < 1 << 20
    )


def test_recovers_language_shares_of_mixed_documents(spark, model):
    rng = random.Random(1)
    mixtures = [{"cc": 3}, {"aa": 140, "bb": 60}, {"cc": 150, "bb": 90, "aa": 60}]
    texts = [
        " ".join(prose(rng, n, lang) for lang, n in counts.items())
        for counts in mixtures
    ]
    result_df = identify_languages(
        make_texts_df(spark, enumerate(texts)), model
    ).orderBy("doc_id")
    for counts, (_, _, top_lang, score, languages) in zip(
        mixtures, collect_rows(result_df), strict=True
    ):
        shares = {entry["lang"]: entry["share"] for entry in languages}
        assert list(shares) == list(counts) and (top_lang, score) == next(
            iter(shares.items())
        )
        expected = {
            lang: count / sum(counts.values()) for lang, count in counts.items()
        }
        assert shares == pytest.approx(expected, abs=0.02)


def test_penalty_prevents_single_foreign_word_from_adding_a_language(spark, model):
    docs_df = make_texts_df(spark, [(1, prose(random.Random(2), 200) + " коведани")])
    for penalty, expected_count in [(2.0, 1), (0.1, 2)]:
        assert (
            len(identify_languages(docs_df, model, penalty).first().languages)
            == expected_count
        )


def test_identification_preserves_edge_case_rows(spark, model):
    assert model.languages == ("aa", "bb", "cc")
    rows = [*edge_case_texts(random.Random(3))[:-1], (1, "12 + 3 … \u0301"), (2, "語")]
    docs_df = with_clashing_columns(make_texts_df(spark, rows))
    result_df = identify_languages(docs_df, model)
    assert sorted(result_df.columns) == sorted(
        [*docs_df.columns, "lang_pred", "languages"]
    )
    undetermined_ids = (1, 900, 901, 902)
    assert_same_rows(
        result_df["doc_id", "lang_pred", "score"],
        [
            (i, "und", 0.0) if i in undetermined_ids else (i, "aa", float(i != 2))
            for i, _ in rows
        ],
    )


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert not collect_rows(identify_languages(make_texts_df(spark, []), model))
    empty_model = train_language_model(create_dataframe(spark, [], LABELLED_SCHEMA))
    result_df = identify_languages(make_texts_df(spark, [(1, "text")]), empty_model)
    assert collect_rows(result_df) == [(1, "text", "und", 0.0, [])]


def test_document_languages_query_is_accurate_without_label_leakage(
    spark, sample, tmp_path
):
    docs_df = spark.read.parquet(f"{sample}/documents.parquet")
    true_labels, predictions = dict(
        collect_rows(docs_df["doc_id", "lang"])
    ), queries.document_languages(spark, sample)
    predictions = collect_rows(predictions)
    assert len(predictions) == len(true_labels) and all(
        0 <= row[3] <= 1 for row in predictions
    )
    assert all(
        row[1] == (zlib.crc32(str(row[0]).encode()) % 4 == 2) for row in predictions
    )
    is_correct = [
        lang == true_labels[doc_id]
        for doc_id, held_out, lang, _ in predictions
        if held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)

    is_held_out = col("doc_id").isin([row[0] for row in predictions if row[1]])
    relabelled_df = docs_df.withColumn(
        "lang", when(is_held_out, "zz").otherwise(col("lang"))
    )
    relabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(queries.document_languages(spark, tmp_path), predictions)
