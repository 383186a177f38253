"""Streaming recipe view counts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, to_date, window

from pantrylens.jobs.state import increment_counts, get_affected_partitions
from pantrylens.operators.relational import top_k_per_group
from pantrylens.plans.entities import filter_timestamped, is_late, recipe_views
from pantrylens.plans.reports.assignment import customer_assignment
from pantrylens.sources.store import TableStore, Transaction
from pantrylens.sources.tables import Folder, StoredSource, Tables
from pantrylens.streaming.runner import MicroBatchConfig, StreamJob

TOP_RECIPES_TABLE = "top_recipes"
LATE_VIEWS_TABLE = "late_views"
SUPPLIER_VIEWS_TABLE = "supplier_views"
_HOURLY_VIEWS_TABLE = "hourly_views"
_ASSIGNMENT_TABLE = "viewer_assignment"
_VIEWERS_TABLE = "daily_viewers"


def stream_top_recipes(
    spark: SparkSession,
    source: StoredSource,
    target: Folder | None = None,
    *,
    k: int = 3,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Rank the ``k`` most viewed recipes in one-hour windows that slide every 30 minutes.

    Views with no timestamp or received over an hour late go to ``late_views`` instead. Counts are
    partitioned by date, so the streaming query is stateless and a batch reads only the partitions
    it affects.
    """
    job = StreamJob(spark, source, target, pace)
    views = recipe_views(job.log).withColumn("on_time", is_late().eqNullSafe(False))
    on_time_views = views.filter("on_time").select("event_timestamp", "recipe_id")
    job.merge_into(
        TOP_RECIPES_TABLE, on_time_views, partial(_merge_rankings, k=k), reread=True
    )
    job.append_to(
        LATE_VIEWS_TABLE,
        views.filter("NOT on_time").select(*job.log.columns, "recipe_id"),
    )
    job.run()
    return job.store.read(TOP_RECIPES_TABLE).drop("day")


def _merge_rankings(
    views: DataFrame, store: TableStore, transaction: Transaction, k: int
) -> None:
    """Increment the windowed view counts and recompute the rankings for the affected days."""
    batch_counts = (
        views.groupBy(window("event_timestamp", "1 hour", "30 minutes"), "recipe_id")
        .count()
        .selectExpr(
            "to_date(window.start) AS day",
            "window.start AS start",
            "recipe_id",
            "count",
        )
    )
    counts = increment_counts(
        store,
        transaction,
        _HOURLY_VIEWS_TABLE,
        batch_counts,
        "day",
        ["start", "recipe_id"],
    )
    window_counts = counts.selectExpr(
        "day", "start AS window_start", "recipe_id", "count AS recipe_views"
    )
    order_by = [desc("recipe_views"), "recipe_id"]
    top_recipes = top_k_per_group(
        window_counts, ["window_start"], order_by, k, rank="recipe_rank"
    )
    top_recipes = top_recipes.select(
        "window_start", "recipe_rank", "recipe_id", "recipe_views", "day"
    )
    transaction.replace(
        TOP_RECIPES_TABLE, top_recipes, ["day"], get_affected_partitions(counts, "day")
    )


def stream_supplier_views(
    spark: SparkSession,
    source: StoredSource,
    target: Folder | None = None,
    *,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Maintain daily counts of recipe views and distinct viewing customers per supplier.

    Views from anonymous and unassigned visitors are counted under a null supplier. The
    customer-to-supplier assignment is saved on the first run and is never refreshed.
    """
    job = StreamJob(spark, source, target, pace)
    if _ASSIGNMENT_TABLE not in job.store:
        assignments = customer_assignment(Tables(spark, source)).select(
            "customer_id", "supplier_id"
        )
        with job.store.transaction(_ASSIGNMENT_TABLE) as transaction:
            transaction.replace(_ASSIGNMENT_TABLE, assignments)
    views = recipe_views(filter_timestamped(job.log)).select(
        to_date("event_timestamp").alias("activity_date"), "customer_id"
    )
    job.merge_into(SUPPLIER_VIEWS_TABLE, views, _merge_supplier_views)
    job.run()
    return job.store.read(SUPPLIER_VIEWS_TABLE)


def _merge_supplier_views(
    views: DataFrame, store: TableStore, transaction: Transaction
) -> None:
    """Add the batch to the daily supplier totals, counting each customer once per day."""
    viewer_keys = ["activity_date", "customer_id"]
    supplier_keys = ["activity_date", "supplier_id"]
    viewers = transaction.append(
        _VIEWERS_TABLE, views.groupBy(*viewer_keys).count(), ["activity_date"]
    )
    affected_partitions = get_affected_partitions(viewers, "activity_date")
    existing_viewers = (
        store.read(_VIEWERS_TABLE, viewers, affected_partitions)
        .groupBy(*viewer_keys)
        .agg(F.sum("count").alias("earlier_views"))
    )
    increments = (
        viewers.join(existing_viewers, viewer_keys, "left")
        .join(store.read(_ASSIGNMENT_TABLE), "customer_id", "left")
        .selectExpr(
            *supplier_keys,
            "count AS recipe_views",
            "bigint(customer_id IS NOT NULL AND earlier_views IS NULL) AS customers",
        )
    )
    totals = (
        store.read(SUPPLIER_VIEWS_TABLE, increments, affected_partitions)
        .union(increments)
        .groupBy(*supplier_keys)
        .agg(
            F.sum("recipe_views").alias("recipe_views"),
            F.sum("customers").alias("customers"),
        )
    )
    transaction.replace(
        SUPPLIER_VIEWS_TABLE, totals, ["activity_date"], affected_partitions
    )
