"""Test tokenization, the rANS entropy coder and the token file round trip."""

import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException

from pantrylens.llm import queries
from pantrylens.llm.rans import (
    PRECISION_BITS,
    RansCoder,
    CorruptBlockError,
    normalize_counts,
)
from pantrylens.llm.token_files import read_token_files, write_token_files
from pantrylens.llm.tokens import TextEncoder, Vocabulary
from tests.llm.support import (
    ids_to_bytes,
    reference_token_ids,
    edge_case_texts,
    prose,
    make_texts_df,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(queries.VOCABULARY_FILE, 1)


@pytest.fixture(scope="module")
def skewed():
    ids = (np.random.default_rng(0).zipf(1.2, 70_001) % 90_000).astype(np.uint32)
    return ids, RansCoder(normalize_counts(np.bincount(ids)))


@pytest.mark.parametrize("memory_bytes", [0, 1 << 20])
@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_token_ids_match_reference_tokenizer(name, by_word, memory_bytes):
    vocabulary = Vocabulary.load(f"{name}.json", 1)
    rng = random.Random(0)
    encoder = TextEncoder(vocabulary.definition, memory_bytes)
    assert encoder.by_word == by_word
    alphabet = "ab'sStİΣς1.! \t\n\v\f\r\x1c\x85\u00a0\u0301\u200b\u3000語"
    random_texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(500)
    ]
    for texts in (
        random_texts,
        [text for _, text in edge_case_texts(rng)],
        random_texts,
        [None],
    ):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        actual = [[*ids[start:end], 1] for start, end in zip(offsets, offsets[1:])]
        assert actual == reference_token_ids(vocabulary, texts)


@settings(max_examples=40)
@given(
    st.lists(st.integers(0, 300), max_size=40), st.integers(1, 90), st.integers(1, 4)
)
def test_coder_round_trips_arbitrary_ids(values, repeats, lanes):
    ids = np.array(values * repeats, np.uint32)
    coder = RansCoder(normalize_counts(np.bincount(ids, minlength=301)))
    assert coder.decode(coder.encode(ids, lanes)).tolist() == ids.tolist()


def test_encoded_size_is_close_to_entropy(skewed):
    ids, coder = skewed
    probabilities = np.bincount(ids)[ids] / len(ids)
    assert len(coder.encode(ids)) * 8 < 1.04 * -np.log2(probabilities).sum()


def test_decoding_can_start_at_any_checkpoint(skewed):
    ids, coder = skewed
    block = coder.encode(ids, max_lanes=8)
    for start, end in [
        (0, 1),
        (4095, 4097),
        (4096, 8192),
        (30_000, 30_000),
        (69_990, 70_001),
    ]:
        assert np.array_equal(coder.decode(block, start, end), ids[start:end])


def test_rare_ids_get_nonzero_frequency():
    frequencies = normalize_counts(np.array([10**15, 0, 1]))
    assert frequencies.tolist() == [(1 << PRECISION_BITS) - 1, 0, 1]
    with pytest.raises(ValueError, match="no frequency"):
        RansCoder(frequencies).encode(np.array([1]))


def test_decode_rejects_corrupt_blocks_and_mismatched_frequency_table(skewed):
    ids, coder = skewed
    block = coder.encode(ids)
    # Deliberately corrupt the block with bit flips and truncation.
    flipped_blocks = [
        block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :] for i in (5, 40, 9000)
    ]
    for corrupt_block in (*flipped_blocks, block[:-8], b""):
        with pytest.raises(CorruptBlockError):
            coder.decode(corrupt_block)
    with pytest.raises(CorruptBlockError, match="frequency table"):
        RansCoder(normalize_counts(np.bincount(ids) + 1)).decode(block)


def test_files_round_trip_all_rows_in_doc_id_order(spark, vocabulary, tmp_path):
    rng = random.Random(1)
    rows = [
        (i * 3, prose(rng, rng.randrange(80))) for i in range(200)
    ] + edge_case_texts(rng)
    rng.shuffle(rows)
    docs_df = with_clashing_columns(make_texts_df(spark, rows))
    write_token_files(docs_df, str(tmp_path), vocabulary, block_tokens=700)

    stored_rows = collect_rows(read_token_files(spark, str(tmp_path)).orderBy("start"))
    expected = zip(rows, reference_token_ids(vocabulary, [text for _, text in rows]))
    assert_same_rows(
        [(doc_id, count, ids) for doc_id, _, count, ids in stored_rows],
        [(doc_id, len(ids), ids_to_bytes(ids)) for (doc_id, _), ids in expected],
    )
    doc_ids, starts, counts, _ = zip(*stored_rows)
    assert list(doc_ids) == [*sorted(doc_ids[:-1]), None]
    assert list(starts) == [0, *accumulate(counts[:-1])]

    files = sorted((tmp_path / "blocks").glob("*.parquet"))
    block_starts = [
        start for file in files for start in pq.read_table(file)["start"].to_pylist()
    ]
    assert 1 < len(files) < len(block_starts) and block_starts == sorted(block_starts)

    filtered_df = read_token_files(spark, str(tmp_path), between=(100, 201))
    assert_same_rows(
        filtered_df, [row for row in stored_rows[:-1] if 100 <= row[0] <= 201]
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs_df.limit(1), str(tmp_path), vocabulary)


def test_corrupt_file_fails_the_job(spark, vocabulary, tmp_path):
    write_token_files(
        make_texts_df(spark, [(1, "some words")]), f"{tmp_path}/good", vocabulary
    )
    # Write a copy with a deliberately truncated block.
    frequencies_df, blocks_df = (
        spark.read.parquet(f"{tmp_path}/good/{name}")
        for name in ("frequencies", "blocks")
    )
    frequencies_df.write.parquet(f"{tmp_path}/bad/frequencies")
    blocks_df.withColumn("block", blocks_df.block.substr(1, 40)).write.parquet(
        f"{tmp_path}/bad/blocks"
    )
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, f"{tmp_path}/bad").collect()


def test_empty_input_round_trips(spark, vocabulary, tmp_path):
    write_token_files(make_texts_df(spark, []), str(tmp_path), vocabulary)
    assert not collect_rows(read_token_files(spark, str(tmp_path)))


def test_consecutive_long_documents_do_not_skew_file_sizes(spark, vocabulary, tmp_path):
    rows = [
        (doc_id, "a " * (3000 if 100 <= doc_id < 160 else 3)) for doc_id in range(3000)
    ]
    write_token_files(make_texts_df(spark, rows), str(tmp_path), vocabulary)
    tables = [pq.read_table(file) for file in (tmp_path / "blocks").glob("*.parquet")]
    token_counts = [sum(map(sum, table["lengths"].to_pylist())) for table in tables]
    assert sum(token_counts) == 60 * 3001 + 2940 * 4
    assert len(token_counts) == 8 and max(token_counts) < 1.25 * sum(token_counts) / 8


def test_query_returns_checksums_for_all_documents(spark, sample, vocabulary):
    docs = pq.read_table(f"{sample}/documents.parquet").sort_by("doc_id").to_pydict()
    token_lists = reference_token_ids(vocabulary, docs["text"])
    starts = accumulate(map(len, token_lists), initial=0)
    checksums = [zlib.crc32(ids_to_bytes(ids)) for ids in token_lists]
    expected = zip(docs["doc_id"], starts, map(len, token_lists), checksums)
    assert_same_rows(queries.stored_token_digests(spark, sample), expected)
