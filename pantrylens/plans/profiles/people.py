"""Diagnostic views of customer accounts and survey answers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, count, count_if

from pantrylens.functions.text import joined
from pantrylens.operators.relational import attach_count, top_n_wide
from pantrylens.sources.tables import Source, Tables, read_table


def customer_directory(spark: SparkSession, source: Source) -> DataFrame:
    """Return all accounts sorted by last and first name, with the full name used in reports."""
    return (
        read_table(spark, source, "customer_data")
        .orderBy(
            asc_nulls_last("last_name"), asc_nulls_last("first_name"), "customer_id"
        )
        .withColumn("customer_name", joined("first_name", " ", "last_name"))
        .select("customer_id", "customer_name", "email")
    )


def accounts_with_addresses(spark: SparkSession, source: Source) -> DataFrame:
    """Left join accounts to their addresses, keeping accounts that have none."""
    tables = Tables(spark, source)
    return tables["customer_data"].join(
        tables["customer_address"], "customer_id", "left"
    )


def accounts_with_answer_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return every account with its active answer count, which is null if it has none."""
    accounts = read_table(spark, source, "customer_data")
    return attach_count(
        accounts, active_answers(spark, source), ["customer_id"], "food_pref_count"
    )


def active_answers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the active survey answers."""
    return read_table(spark, source, "customer_survey").filter("is_active = true")


def answers_with_tags(spark: SparkSession, source: Source) -> DataFrame:
    """Join survey answers to their tag text, dropping answers with no matching tag."""
    tables = Tables(spark, source)
    return tables["customer_survey"].join(tables["recipe_tags"], "tag_id")


def answers_per_tag(spark: SparkSession, source: Source) -> DataFrame:
    """Count total and active answers per tag id, including unknown and null ids."""
    return (
        read_table(spark, source, "customer_survey")
        .groupBy("tag_id")
        .agg(count("*").alias("answers"), count_if("is_active").alias("active_answers"))
    )


def first_answers_wide(spark: SparkSession, source: Source, *, n: int = 3) -> DataFrame:
    """Pivot the first ``n`` raw answers per customer id into columns, keeping duplicates."""
    answers = answers_with_tags(spark, source)
    return top_n_wide(answers, ["customer_id"], "tag_property", n, "answer")
