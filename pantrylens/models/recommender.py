"""Recipe recommendations based on viewing history.

A recipe's score is its overall popularity multiplied by the customer's affinity for its
best-matching tag. Tag importance is learned from the data: customers return to a cuisine far more
often than expected by chance, but not to a generic tag such as "easy".
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    nvl,
    pmod,
    size,
)

from pantrylens.models.cutoff import DEFAULT_CUTOFF, is_before_cutoff
from pantrylens.operators.relational import (
    broadcast_if_small,
    expand_duplicates,
    skew_join,
    top_k_per_group,
)
from pantrylens.operators.sequences import scan
from pantrylens.plans.entities import cleaned_recipes, recipe_views
from pantrylens.session import shuffle_partitions
from pantrylens.sources.scratch import Snapshots, materialize
from pantrylens.sources.tables import Source, Tables

# Added to every recipe so that overall popularity is handled like any other per-tag ranking.
_WILDCARD_TAG = ""

# Weight of tag affinity relative to popularity.
TAG_AFFINITY_WEIGHT = 10

# Pseudo-count of non-repeat views, which shrinks noisy loyalty estimates for rare tags.
LOYALTY_PRIOR = 10

# Target number of exploded (view, tag) rows per task, regardless of history size.
TAGS_PER_TASK = 500_000

# Customers who viewed at most this many of a tag's recipes only need the head of its ranking.
HEAD_SEEN = 32

# Number of hash buckets used to spread out equally popular recipes during ranking.
_TIE_BUCKETS = 256


def learned_recipe_recommendations(
    spark: SparkSession, source: Source, *, cutoff: str = DEFAULT_CUTOFF, k: int = 10
) -> DataFrame:
    """Recommend ``k`` unseen recipes to each customer, based on views before ``cutoff``.

    A customer's profile covers all tags of the recipes they viewed. Within a tag, scores are
    proportional to popularity, so only the top ``k`` unseen recipes per tag are candidates and no
    customer is scored against the full catalogue. The partition count scales with the history,
    which keeps task size bounded.
    """
    tables = Tables(spark, source)
    activity = tables["website_activity"].filter(
        is_before_cutoff(cutoff) & isnotnull("customer_id")
    )
    viewed = (
        recipe_views(activity)
        .select("customer_id", "recipe_id")
        .distinct()
        .join(cleaned_recipes(tables, "tags"), "recipe_id")
        .select("customer_id", "recipe_id", "tags")
        .withColumn("tags", array_append(nvl("tags", array()), _WILDCARD_TAG))
    )
    metrics = count("*"), F.sum(size("tags"))
    viewed, views, total_tags = Snapshots("seen").save_and_measure(viewed, *metrics)
    tasks = max(shuffle_partitions(spark), total_tags // TAGS_PER_TASK)

    profiles = _build_customer_profiles(viewed, views, tasks).select(
        "customer_id", "tag", "boost", (col("seen") + k).alias("copies")
    )
    rankings = materialize(_rank_recipes_by_tag(viewed, tasks), "popularity")
    scored = (
        _score_candidates(materialize(profiles, "tastes"), rankings, views, k, tasks)
        .unionByName(
            viewed.selectExpr("customer_id", "recipe_id", "true AS known"), True
        )
        .repartition(tasks, "customer_id", "recipe_id")
        .groupBy("customer_id", "recipe_id")
        .agg(F.max("score").alias("score"), count("known").alias("known"))
        .filter("known = 0")
    )
    order = [desc("score"), "recipe_id"]
    top_k = top_k_per_group(scored, ["customer_id"], order, k, rank="recipe_rank")
    return top_k.select("customer_id", "recipe_rank", "recipe_id", "score")


def _score_candidates(
    profiles: DataFrame, rankings: DataFrame, views: int, k: int, tasks: int
) -> DataFrame:
    """Score the first ``copies`` recipes per tag and prune those that cannot reach the top ``k``.

    The first ``copies`` positions of a ranking include ``k`` recipes the customer has not seen.
    The highest score at that depth across all rankings is therefore a lower bound on the
    customer's top ``k`` scores.
    """
    join_keys = ["tag", "position"]
    fits_in_head = col("copies") <= k + HEAD_SEEN
    heads = materialize(rankings.filter(col("position") <= k + HEAD_SEEN), "list-heads")

    def score_positions(positions: DataFrame) -> DataFrame:
        shallow = positions.filter(fits_in_head).join(
            broadcast_if_small(heads, heads), join_keys
        )
        deep = skew_join(
            positions.filter(~fits_in_head), rankings.hint("merge"), join_keys
        )
        return shallow.unionByName(deep).selectExpr(
            "*", f"boost * viewers / {max(views, 1)} AS score"
        )

    max_depth_scores = score_positions(profiles.withColumn("position", col("copies")))
    thresholds = max_depth_scores.groupBy("customer_id").agg(
        F.max("score").alias("bar")
    )
    with_thresholds = profiles.repartition(tasks, "customer_id").join(
        thresholds, "customer_id", "left"
    )
    positions = expand_duplicates(
        materialize(with_thresholds, "bars")
    ).withColumnRenamed("copy", "position")
    candidates = score_positions(positions).filter("bar IS NULL OR score >= bar")
    return candidates.select("customer_id", "recipe_id", "score")


def _build_customer_profiles(viewed: DataFrame, views: int, tasks: int) -> DataFrame:
    """Return ``boost`` and the ``seen`` count for each customer's liked tags and the wildcard."""
    tag_counts = (
        viewed.repartition(tasks, "customer_id")
        .withColumn("tag", explode("tags"))
        .groupBy("customer_id", "tag")
        .agg(count("*").alias("seen"))
        .withColumn("all_seen", F.max("seen").over(Window.partitionBy("customer_id")))
    )
    tag_counts = materialize(tag_counts, "tag-counts")

    # Loyalty is the above-chance rate at which a customer's other viewed recipes share the tag.
    # Views are weighted equally so that one very active account cannot dominate the estimate.
    tag_stats = (
        tag_counts.groupBy("tag")
        .agg(
            expr(f"sum(seen) / {max(views, 1)} AS share"),
            expr("sum(seen * try_divide(seen - 1, all_seen - 1)) AS returns"),
            expr(f"sum(IF(all_seen > 1, seen, 0)) + {LOYALTY_PRIOR} AS chances"),
        )
        .selectExpr(
            "tag",
            "share",
            "greatest(try_divide(returns / chances - share, 1 - share), 0) AS loyalty",
        )
    )
    affinities = (
        tag_counts.join(materialize(tag_stats, "loyalty"), "tag")
        .withColumn("liking", expr("loyalty * seen / (all_seen + 1)"))
        .filter((col("liking") > 0) | (col("tag") == _WILDCARD_TAG))
    )
    return affinities.withColumn(
        "boost", expr(f"1 + {TAG_AFFINITY_WEIGHT} * liking / share")
    )


def _rank_recipes_by_tag(viewed: DataFrame, tasks: int) -> DataFrame:
    """Rank each tag's recipes by descending ``viewers`` and store the rank in ``position``."""
    viewer_counts = (
        viewed.groupBy("recipe_id", "tags")
        .count()
        .repartition(tasks, "recipe_id")
        .withColumn("tag", explode("tags"))
        .groupBy("tag", "recipe_id")
        .agg(F.sum("count").alias("viewers"))
    )
    sort_bucket = (
        pmod(F.hash("recipe_id"), lit(_TIE_BUCKETS)) - col("viewers") * _TIE_BUCKETS
    )
    return scan(
        viewer_counts, ["tag"], sort_bucket, ["recipe_id"], running={"position": lit(1)}
    )
