"""Level-wise frequent itemset mining using only joins and aggregations."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from pantrylens.sources.scratch import Snapshots, materialize


def mine_frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return ``items`` and ``count`` for every itemset with a support of at least ``min_count``.

    Each basket has distinct ``items`` and is weighted by its ``count``. The state pairs each
    frequent itemset with the basket suffixes that follow it, merging identical rows. Each level
    extends every itemset by one suffix item, so a task only needs one row in memory at a time.
    Items are sorted by ascending frequency, which leaves the most common ones with few or no
    extensions.
    """
    basket_items = baskets.selectExpr(
        "items AS basket", "count", "explode(items) AS item"
    )
    frequent_items = (
        basket_items.groupBy("item")
        .agg(F.sum("count").alias("uses"))
        .filter(f"uses >= {min_count:d}")
    )
    state = (
        basket_items.join(materialize(frequent_items, "items"), "item")
        .groupBy("basket", "count")
        .agg(expr("sort_array(collect_list(struct(uses, item))).item AS rest"))
        .selectExpr("slice(rest, 1, 0) AS items", "rest", "count")
    )
    levels = []
    with Snapshots("extensions") as snapshots:
        while True:
            state = snapshots.save(
                state.groupBy("items", "rest").agg(F.sum("count").alias("count"))
            )
            candidates = state.selectExpr(
                "*", "posexplode(rest) AS (place, item)"
            ).selectExpr(
                "array_append(items, item) AS items",
                "slice(rest, place + 2, size(rest)) AS rest",
                "count",
            )
            support_counts = candidates.groupBy("items").agg(
                F.sum("count").alias("count")
            )
            levels.append(
                materialize(
                    support_counts.filter(f"count >= {min_count:d}"), "frequent"
                )
            )
            if levels[-1].isEmpty():
                return reduce(DataFrame.union, levels)
            state = candidates.filter("size(rest) > 0").join(
                levels[-1], "items", "left_semi"
            )
