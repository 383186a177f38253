"""Test each pipeline stage on a corpus with known defects, and the pipeline end to end."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from pantrylens.llm import queries
from pantrylens.llm.stages import DOCUMENT_COLUMNS
from pantrylens.llm.tokens import Vocabulary
from pantrylens.sources.scratch import materialize
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    assert_each_token_once,
    apply_random_edits,
    reference_token_ids,
    edge_case_texts,
    prose,
    with_clashing_columns,
    split_words,
)
from tests.support import (
    assert_same_rows,
    create_dataframe,
    collect_rows,
    override_spark_conf,
)

STAGES = dict(corpus_pipeline.STAGES)

# Ids of the edge-case rows that each stage retains, in input order.
EDGE_CASE_RETAINED_IDS = {
    "language_id": [903, 904, 904, 905, 905, None],
    "near_dedup": [900, 901, 902, 903, 904, 905, None, -7],
    "substring_dedup": [900, 901, 902, 903, 904, 904, 905, 905, None, -7],
}


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(0)
    langs = dict(enumerate([*SYLLABLES] * 20))
    texts = {doc_id: prose(rng, 120, lang) for doc_id, lang in langs.items()}
    texts |= {
        100: "12 34 56",
        101: f"{prose(rng, 60, 'bb')} {prose(rng, 60, 'cc')}",
        102: texts[0],
        103: apply_random_edits(rng, texts[3], 1),
        104: f"{prose(rng, 100)} {' '.join(texts[6].split()[:60])}",
        105: " ".join(texts[9].split()[:30]),
    }
    return [
        (i, text, langs.get(i), f"s{i % 4}", len(text)) for i, text in texts.items()
    ]


def test_each_stage_processes_previous_stage_output(spark, corpus, tmp_path):
    docs_df = create_dataframe(spark, corpus, DOCUMENTS_SCHEMA)
    stage_outputs = []
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    for stage in STAGES.values():
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), "stage")
        stage_outputs.append(collect_rows(docs_df))
    identified, near_deduped, substring_deduped, mixed, pieces = stage_outputs

    labelled = [(i, text, lang or "aa", *rest) for i, text, lang, *rest in corpus]
    assert_same_rows(identified, [row for row in labelled if row[0] not in (100, 101)])
    assert_same_rows(
        near_deduped, [row for row in identified if row[0] not in (102, 103)]
    )
    unique_prefix = " ".join(corpus[-2][1].split()[:100])
    assert_same_rows(
        substring_deduped,
        [*corpus[:60], (104, unique_prefix, "aa", "s0", len(unique_prefix))],
    )

    assert sum(len(split_words(row[1])) for row in mixed) == pytest.approx(
        1.5 * 7300, abs=2
    )
    assert all(row[4] == len(row[1]) for row in mixed)
    assert max(Counter(row[0] for row in mixed).values()) == 2
    token_lists = reference_token_ids(
        Vocabulary.load(queries.VOCABULARY_FILE, 2), [row[1] for row in mixed]
    )
    lengths = [(row[0], len(ids)) for row, ids in zip(mixed, token_lists)]
    assert_same_rows(
        [(piece[0], piece[4]) for piece in pieces if piece[1] == 0], lengths
    )
    assert_each_token_once(pieces, [row[0] for row in mixed], token_lists)

    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(corpus_pipeline.run(spark, str(tmp_path)), pieces)


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows(spark, name):
    texts = edge_case_texts(random.Random(1))
    rows = [(i, text, "aa" if i == 903 else None, None, None) for i, text in texts]
    result_df = STAGES[name](
        spark,
        with_clashing_columns(create_dataframe(spark, rows, DOCUMENTS_SCHEMA)),
        "",
    )
    assert name == "pack" or tuple(result_df.columns) == DOCUMENT_COLUMNS
    if name == "pack":
        assert_same_rows(
            result_df.filter("start = 0")[["doc_id"]], [row[:1] for row in rows]
        )
    elif name == "mix_sources":
        assert {row[0] for row in collect_rows(result_df)} == {
            i for i, text in texts if split_words(text)
        }
    else:
        assert_same_rows(
            result_df[["doc_id"]],
            [(doc_id,) for doc_id in EDGE_CASE_RETAINED_IDS[name]],
        )


def test_language_id_raises_instead_of_dropping_unlabelled_corpus(spark):
    docs_df = create_dataframe(
        spark,
        [(1, "some text", None, "s", 9), (2, "12", "aa", "s", 2)],
        DOCUMENTS_SCHEMA,
    )
    with pytest.raises(ValueError, match="all would be rejected"):
        STAGES["language_id"](spark, docs_df, "")


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    create_dataframe(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert not collect_rows(corpus_pipeline.run(spark, str(tmp_path)))
