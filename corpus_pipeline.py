"""Five-stage pipeline that converts raw documents into packed training sequences."""

from pyspark.sql import DataFrame, SparkSession

from pantrylens.llm import stages
from pantrylens.llm.queries import read_corpus_table
from pantrylens.sources.scratch import Snapshots

STAGES = [
    ("language_id", stages.filter_by_language),
    ("near_dedup", stages.deduplicate_documents),
    ("substring_dedup", stages.deduplicate_passages),
    ("mix_sources", stages.resample_by_source_weight),
    ("pack", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed output.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back as
    the next stage's input, so losing an executor recomputes at most one stage.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    snapshots = Snapshots("corpus")
    for _, stage in STAGES:
        docs = snapshots.save(stage(spark, docs, sf_dir))
    return docs
