"""Queries that run each operator on its full input table with production settings.

``source`` is a directory containing the ``documents``, ``labels``, ``benchmark``, ``embeddings``
and ``pages`` tables, each stored as a Parquet file or directory named ``<table>.parquet``.
"""

from os import fspath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2

from pantrylens.llm.embedding_duplicates import group_similar_embeddings
from pantrylens.llm.frames import join_with_size_hint
from pantrylens.llm.html_extraction import extract_main_text, train_block_labeller
from pantrylens.llm.importance import (
    HashedNgrams,
    fit_importance_model,
    rank_by_importance,
)
from pantrylens.llm.language import identify_languages, train_language_model
from pantrylens.llm.mixing import plan_mixture
from pantrylens.llm.near_duplicates import group_near_duplicates
from pantrylens.llm.neighbours import find_nearest_neighbours
from pantrylens.llm.packing import pack_documents
from pantrylens.llm.quality import score_quality, train_quality_model
from pantrylens.llm.substrings import remove_repeated_passages
from pantrylens.llm.token_files import read_token_files, write_token_files
from pantrylens.llm.tokens import Vocabulary
from pantrylens.llm.url_filter import (
    ALLOW,
    BLOCK,
    apply_rules,
    classify_urls,
    train_url_model,
)
from pantrylens.llm.words import normalize_whitespace
from pantrylens.sources.scratch import create_scratch_folder
from pantrylens.sources.tables import Folder

VOCABULARY_FILE = "word_bpe_49k.json"
STORED_END_ID = 1
PACKED_END_ID = 2

MIXTURE_CONFIG = {"weights": (5, 2, 1), "scale": 1.5, "max_epochs": 2}

QUALITY_THRESHOLD = 0.3

URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}

# DuckDB equivalent of repeated_passage_digests.
REPEATED_PASSAGE_DIGESTS_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13
), repeats AS (
    SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 13)) AS place FROM repeats
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

# DuckDB equivalent of benchmark_like_sample. DuckDB has no CRC-32, so it is computed byte by byte.
BENCHMARK_LIKE_SAMPLE_SQL = r"""
WITH texts AS (
    SELECT doc_id, false AS wanted, text FROM documents
    UNION ALL SELECT NULL, true, text FROM benchmark
), features AS (
    SELECT doc_id, wanted, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS word
    FROM texts
), spelled AS (
    SELECT word, [if(step % 8 = 0, ('0x' || hex(word)[step // 4 + 1 : step // 4 + 2])::BIGINT, 0)
        FOR step IN range(8 * strlen(word))] AS steps
    FROM (SELECT DISTINCT word FROM features)
), hashed AS (
    SELECT word, xor(list_reduce(steps,
        lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384),
        4294967295), 4294967295) % 10000 AS bucket
    FROM spelled
), counts AS (
    SELECT bucket, count_if(NOT wanted)::DOUBLE AS s, count_if(wanted)::DOUBLE AS t
    FROM features JOIN hashed USING (word)
    GROUP BY bucket
), gains AS (
    SELECT bucket, floor(1000 * ln(
        (t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM counts
), weighed AS (
    SELECT doc_id, count(gain) AS n_features,
        coalesce(floor(sum(gain) / count(gain)), 0)::BIGINT AS weight,
        (('0x' || sha256('2024:' || doc_id)[:8])::BIGINT + 0.5::DOUBLE) / 4294967296 AS uniform
    FROM documents
    LEFT JOIN (features JOIN hashed USING (word) JOIN gains USING (bucket)) USING (doc_id)
    GROUP BY doc_id
), scored AS (
    SELECT doc_id, n_features, weight, weight + floor(-1000 * ln(-ln(uniform)))::BIGINT AS score
    FROM weighed
), placed AS (
    SELECT *, row_number() OVER (ORDER BY n_features >= 20 DESC, score DESC, doc_id) AS place,
        10 * count_if(n_features >= 20) OVER () // 100 AS drawn
    FROM scored
)
SELECT doc_id, n_features, weight, score, if(place <= drawn, place, NULL) AS rank FROM placed
"""


def read_corpus_table(spark: SparkSession, source: Folder, table: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{fspath(source)}/{table}.parquet")


def similar_embedding_groups(spark: SparkSession, source: Folder) -> DataFrame:
    """Link and group embeddings that share a label and have cosine similarity of at least 0.98."""
    return group_similar_embeddings(
        read_corpus_table(spark, source, "embeddings"), threshold=0.98
    )


def stored_token_digests(spark: SparkSession, source: Folder) -> DataFrame:
    """Round-trip all documents through token files and return each one's offset and checksum."""
    path = create_scratch_folder(spark, "token-files")
    vocabulary = Vocabulary.load(VOCABULARY_FILE, STORED_END_ID)
    write_token_files(read_corpus_table(spark, source, "documents"), path, vocabulary)
    stored_df = read_token_files(spark, path)
    return stored_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def nearest_embeddings(spark: SparkSession, source: Folder) -> DataFrame:
    """Find the 10 nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read_corpus_table(spark, source, "embeddings")
    return find_nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def near_duplicate_documents(spark: SparkSession, source: Folder) -> DataFrame:
    """Group near-duplicate documents using 5-word shingles and a similarity threshold of 0.8."""
    groups = group_near_duplicates(read_corpus_table(spark, source, "documents"))
    return groups.select("doc_id", "class_id", "kept")


def repeated_passage_digests(spark: SparkSession, source: Folder) -> DataFrame:
    """Deduplicate passages against earlier documents and return word counts and a text digest."""
    deduplicated_df = remove_repeated_passages(
        read_corpus_table(spark, source, "documents"), window=13
    )
    digest = sha2(normalize_whitespace("text"), 256)
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def document_languages(spark: SparkSession, source: Folder) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    docs = read_corpus_table(spark, source, "documents").withColumn(
        "held_out", _assign_fold(4) == 2
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def source_mixture(spark: SparkSession, source: Folder) -> DataFrame:
    """Plan how many words to take from each document for a mixture 1.5 times the corpus size."""
    return plan_mixture(read_corpus_table(spark, source, "documents"), **MIXTURE_CONFIG)


def packed_pieces(spark: SparkSession, source: Folder) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the position of each chunk."""
    vocabulary = Vocabulary.load(VOCABULARY_FILE, PACKED_END_ID)
    return pack_documents(
        read_corpus_table(spark, source, "documents"), vocabulary
    ).drop("ids")


def page_texts(spark: SparkSession, source: Folder) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_corpus_table(spark, source, "pages")
    texts = extract_main_text(pages, train_block_labeller(pages))
    return texts.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def quality_scores(spark: SparkSession, source: Folder) -> DataFrame:
    """Score each document's quality, excluding the 20% ``held_out`` split from training."""
    docs = read_corpus_table(spark, source, "documents").select("doc_id", "text")
    labels = read_corpus_table(spark, source, "labels").filter(_assign_fold(5) != 0)
    model = train_quality_model(
        join_with_size_hint(docs, labels.selectExpr("doc_id", "quality AS label"))
    )
    return score_quality(docs, model).select(
        "doc_id",
        (_assign_fold(5) == 0).alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def benchmark_like_sample(spark: SparkSession, source: Folder) -> DataFrame:
    """Weight documents by similarity to the benchmark and rank a 10% importance sample."""
    docs, target = (
        read_corpus_table(spark, source, name) for name in ("documents", "benchmark")
    )
    model = fit_importance_model(docs, target, HashedNgrams(longest=1, buckets=10_000))
    return rank_by_importance(docs, model, percent=10, min_words=20, seed=2024)


def url_verdicts(spark: SparkSession, source: Folder) -> DataFrame:
    """Classify page URLs by rule, falling back to a tree model trained on rule-labelled URLs."""
    pages = read_corpus_table(spark, source, "pages").select("page_id", "url")
    examples = apply_rules(pages, URL_RULES).withColumn(
        "blocked", col("verdict") == BLOCK
    )
    return classify_urls(pages, URL_RULES, train_url_model(examples)).drop("url")


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
