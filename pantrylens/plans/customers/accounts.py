"""Customer eligibility, account deduplication and cohort retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    lit,
    min_by,
    nullif,
    when,
)

from pantrylens.functions.text import normalize_key
from pantrylens.functions.timestamps import week_start
from pantrylens.operators.geocoding import PLACE_KEYS, geocode
from pantrylens.operators.graph import with_component
from pantrylens.operators.relational import attach_count, skew_join
from pantrylens.plans.entities import filter_timestamped
from pantrylens.sources.tables import Source, Tables


def customer_eligibility(spark: SparkSession, source: Source) -> DataFrame:
    """Return the recommendation eligibility status of every known customer id.

    ``status`` is the first of ``no_profile``, ``no_address``, ``unknown_city`` and ``no_survey``
    that applies, otherwise ``eligible``.
    """
    tables = Tables(spark, source)
    places = (
        tables["us_cities"].groupBy(*PLACE_KEYS).agg(F.min("city_id").alias("city_id"))
    )
    tags = tables["recipe_tags"].selectExpr("tag_id", "true AS known_tag")
    profiles = tables["customer_data"].selectExpr("customer_id", "true AS profile")
    addresses = geocode(
        tables["customer_address"], places, "customer_city", "customer_state", "left"
    ).selectExpr("customer_id", "true AS address", "city_id")
    answers = tables["customer_survey"].join(tags, "tag_id", "left")
    status = (
        when(col("profiles") == 0, "no_profile")
        .when(col("addresses") == 0, "no_address")
        .when(col("matched_addresses") == 0, "unknown_city")
        .when(col("answers") == 0, "no_survey")
        .otherwise("eligible")
    )
    return (
        profiles.unionByName(addresses, allowMissingColumns=True)
        .unionByName(answers, allowMissingColumns=True)
        .filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            count("profile").alias("profiles"),
            count("address").alias("addresses"),
            count("city_id").alias("matched_addresses"),
            count("known_tag").alias("answers"),
        )
        .withColumn("status", status)
        .drop("profiles")
    )


def duplicate_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each person's accounts to their minimum customer id, to avoid duplicate mailings.

    Accounts match on email (which must contain ``@``) or on name, city and state. Matching is
    transitive and ignores case and surrounding spaces. Empty values never match.
    """
    tables = Tables(spark, source)
    accounts = tables["customer_data"]
    with_email = accounts.filter(col("email").contains("@"))
    with_address = accounts.join(tables["customer_address"], "customer_id")
    edges = _links(with_email, ["email"]).unionByName(
        _links(
            with_address, ["first_name", "last_name", "customer_city", "customer_state"]
        )
    )
    clusters = with_component(
        accounts.select("customer_id"), "customer_id", edges, "person_id"
    )
    return attach_count(clusters, clusters, ["person_id"], "accounts").select(
        "customer_id", "person_id", "accounts"
    )


def _links(accounts: DataFrame, match_keys: list[str]) -> DataFrame:
    """Build an edge from each duplicate account to the minimum id with the same ``match_keys``.

    This produces one edge per account rather than one per pair of accounts.
    """
    normalized_keys = [
        nullif(normalize_key(key), lit("")).alias(key) for key in match_keys
    ]
    keyed = accounts.select(col("customer_id").alias("src"), *normalized_keys).dropna()
    duplicate_keys = (
        keyed.groupBy(*match_keys)
        .agg(F.min("src").alias("dst"), F.max("src").alias("last"))
        .filter("dst < last")
    )
    return skew_join(keyed, duplicate_keys, match_keys).select("src", "dst")


def weekly_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute weekly retention for customer cohorts defined by first active week.

    Cohorts are segmented by whether the customer has an active survey answer.
    """
    tables = Tables(spark, source)
    active_answers = (
        tables["customer_survey"].filter("is_active").select("customer_id", "is_active")
    )
    cohort_window = Window.partitionBy("cohort_week", "surveyed")
    return (
        filter_timestamped(tables["website_activity"])
        .filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(collect_set(week_start("event_timestamp")).alias("weeks"))
        .join(active_answers.groupBy("customer_id").count(), "customer_id", "left")
        .selectExpr(
            "array_min(weeks) AS cohort_week",
            "count IS NOT NULL AS surveyed",
            "explode(weeks) AS week",
        )
        .withColumn("week_offset", expr("datediff(week, cohort_week) DIV 7"))
        .groupBy("cohort_week", "surveyed", "week_offset")
        .agg(count("*").alias("active_customers"))
        .withColumn(
            "cohort_size", min_by("active_customers", "week_offset").over(cohort_window)
        )
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )
