"""Pipeline stages that turn raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes only ``docs``. All but the last return
exactly the columns in :data:`DOCUMENT_COLUMNS`. Long texts are processed in full, and empty input
gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from pantrylens.llm.language import identify_languages, train_language_model
from pantrylens.llm.mixing import mix_sources
from pantrylens.llm.near_duplicates import drop_near_duplicates
from pantrylens.llm.packing import pack_documents
from pantrylens.llm.queries import MIXTURE_CONFIG, PACKED_END_ID, VOCABULARY_FILE
from pantrylens.llm.substrings import remove_repeated_passages
from pantrylens.llm.tokens import Vocabulary

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Minimum fraction of a document's words that must be in its dominant language.
MIN_LANGUAGE_SHARE = 0.6


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a dominant language, and fill a null ``lang`` with the prediction.

    The model is trained on the labelled documents. Texts that are null, contain no letters, use an
    unknown script or have no dominant language are dropped. Long texts are scored on all their
    words, and duplicate rows are kept. Raises ``ValueError`` if there is text but no training data.
    """
    model = train_language_model(docs)
    if not model.languages and not docs.filter(col("text").rlike(r"\p{L}")).isEmpty():
        raise ValueError(
            "No document has both a lang and a text, so all would be rejected"
        )
    scored_df = identify_languages(docs.select(*DOCUMENT_COLUMNS), model)
    filtered_df = scored_df.filter(col("score") >= MIN_LANGUAGE_SHARE)
    return filtered_df.withColumn("lang", coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, and one row per duplicated id.

    Rows with a null id and texts without words are not clustered and are kept. Long texts are
    compared on all their shingles.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, and drop documents that lose all their words.

    Rows with a null id and null or short texts are unchanged. Long texts are searched in full.
    """
    cleaned_df = remove_repeated_passages(docs.select(*DOCUMENT_COLUMNS))
    return _recompute_n_chars(cleaned_df.filter("n_removed = 0 OR n_removed < n_words"))


def resample_by_source_weight(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Repeat, truncate or drop documents so that each source matches its target weight.

    A document sampled twice yields two rows with the same id. Texts without words are dropped, and
    a null source is treated as a separate source. All words of a long text are counted.
    """
    return _recompute_n_chars(
        mix_sources(docs.select(*DOCUMENT_COLUMNS), **MIXTURE_CONFIG)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return each piece with its ids and position.

    Duplicate rows and null texts are included. A long text spans as many sequences as needed.
    """
    return pack_documents(docs, Vocabulary.load(VOCABULARY_FILE, PACKED_END_ID))


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )
