"""Recipe tag prediction based on ingredients."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from pantrylens.operators.relational import (
    repartition_for_fanout,
    top_k_per_group,
    with_scalar,
)
from pantrylens.plans.entities import cleaned_recipes
from pantrylens.session import ship_package
from pantrylens.sources.scratch import Snapshots, materialize
from pantrylens.sources.tables import Source, Tables

# Pseudo-count of untagged recipes, which shrinks the tag rates of rare ingredients.
SMOOTHING = 3

# Target number of distinct ingredient sets per task, and of scores held in memory at a time.
SETS_PER_BLOCK = 8192
SCORES_PER_BATCH = 1 << 17


def recipe_tag_prediction(
    spark: SparkSession, source: Source, *, k: int = 5, folds: int = 5
) -> DataFrame:
    """Predict ``k`` tags for every recipe that has ingredients, without using its own tags.

    Recipes are split into ``folds``, and each fold is scored by a model trained on the others. The
    model stores the rate of each tag per ingredient. A tag's score is the root mean square of
    those rates, so one distinctive ingredient can outweigh several common ones. Remaining slots
    are backfilled with the most common tags of other recipes, with a score of 0.
    """
    recipes = cleaned_recipes(Tables(spark, source), "tags", "ingredients").drop(
        "recipe_name"
    )
    recipes = recipes.withColumn("fold", pmod(F.hash("recipe_id"), lit(folds)))
    recipes, max_tags = Snapshots("recipes").save_and_measure(
        repartition_for_fanout(recipes, "recipe_id"), F.max(array_size("tags"))
    )
    eligible = recipes.filter("size(ingredients) > 0")

    keyed = eligible.withColumn(
        "dish", expr("unhex(md5(to_json(struct(fold, ingredients))))")
    )
    dishes = materialize(
        keyed.select("dish", "fold", "ingredients").distinct(), "dishes"
    )
    predictions = materialize(
        _predict_top_tags(dishes, _out_of_fold_tag_rates(eligible, folds), folds, k),
        "votes",
    )
    scored = (
        keyed.join(predictions, "dish")
        .select("recipe_id", "tag", "score")
        .unionByName(
            _most_common_tags(recipes, eligible, k, max_tags), allowMissingColumns=True
        )
        .groupBy("recipe_id", "tag")
        .agg(
            expr("zeroifnull(max(score)) AS score"),
            expr("IF(count(score) = 0, max(other_recipes), NULL) AS other_recipes"),
        )
    )
    order = [desc("score"), desc("other_recipes"), "tag"]
    top_k = top_k_per_group(scored, ["recipe_id"], order, k, rank="tag_rank")
    return top_k.select("recipe_id", "tag_rank", "tag", "score")


def _predict_top_tags(
    dishes: DataFrame, model: DataFrame, folds: int, k: int
) -> DataFrame:
    """Return ``dish``, ``tag`` and ``score`` for the top ``k`` tags of each ingredient set."""
    ship_package(dishes.sparkSession)

    def score_group(block: pa.Table, rates: pa.Table) -> pa.Table:
        return _score_block(block, rates, k)

    group_keys = ["fold", "block"]
    blocks, rates = (
        repartition_for_fanout(df, *group_keys).groupBy(*group_keys)
        for df in _in_blocks(dishes, model, folds)
    )
    return blocks.cogroup(rates).applyInArrow(
        score_group, "dish binary, tag string, score double"
    )


def _in_blocks(
    dishes: DataFrame, model: DataFrame, folds: int
) -> tuple[DataFrame, DataFrame]:
    """Hash-partition the ingredient sets into blocks and select the rates each block needs.

    A common ingredient has a rate for nearly every tag, so its rates are shuffled once per block
    instead of once per recipe.
    """
    num_blocks = max(math.ceil(dishes.count() / folds / SETS_PER_BLOCK), 1)
    dishes = dishes.withColumn("block", pmod(xxhash64("dish"), lit(num_blocks)))
    block_ingredients = dishes.selectExpr(
        "fold", "block", "explode(ingredients) AS ingredient"
    ).distinct()
    rates = block_ingredients.join(model, ["fold", "ingredient"])
    return dishes, rates.toDF(*rates.columns)


def _score_block(dishes: pa.Table, model: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` tags per ingredient set in one block.

    Scores come from the sparse product of the set-by-ingredient matrix and the ingredient-by-tag
    matrix of squared rates.
    """
    rates = pc.list_flatten(model["rates"].combine_chunks())
    tags = rates.field("tag").unique().sort()
    squared_rates = rates.field("rate").to_numpy() ** 2
    tag_indices = pc.index_in(rates.field("tag"), tags).to_numpy()
    # Append an empty sentinel list for out-of-vocabulary ingredients.
    rate_counts = np.append(pc.list_value_length(model["rates"]).to_numpy(), 0)
    end_offsets = np.cumsum(rate_counts)
    vocabulary = model["ingredient"].combine_chunks()

    sets = dishes["ingredients"].combine_chunks()
    set_sizes = sets.value_lengths().to_numpy()
    set_indices = sets.value_parent_indices().to_numpy()
    model_rows = (
        pc.index_in(sets.flatten(), vocabulary).fill_null(len(vocabulary)).to_numpy()
    )
    results = []
    batch_size = max(SCORES_PER_BATCH // max(len(tags), 1), 1)
    for start in range(0, len(sets), batch_size):
        batch = slice(*np.searchsorted(set_indices, [start, start + batch_size]))
        counts = rate_counts[model_rows[batch]]
        sizes = set_sizes[start : start + batch_size, None]
        rate_indices = np.repeat(
            end_offsets[model_rows[batch]] - np.cumsum(counts), counts
        ) + np.arange(counts.sum())
        flat_indices = (
            np.repeat(set_indices[batch] - start, counts) * len(tags)
            + tag_indices[rate_indices]
        )
        sums = np.bincount(
            flat_indices, squared_rates[rate_indices], len(sizes) * len(tags)
        )
        # Round so that floating-point summation order does not affect tie-breaking.
        scores = np.sqrt(sums.reshape(len(sizes), len(tags)) / sizes).round(9)
        top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        row, rank = np.nonzero(np.take_along_axis(scores, top_indices, axis=1))
        results.append(
            (row + start, top_indices[row, rank], scores[row, top_indices[row, rank]])
        )
    dish_idx, tag_idx, score = map(np.concatenate, zip(*results))
    return pa.table(
        {
            "dish": dishes["dish"].take(dish_idx),
            "tag": tags.take(tag_idx),
            "score": score,
        }
    )


def _out_of_fold_tag_rates(recipes: DataFrame, folds: int) -> DataFrame:
    """Compute smoothed tag ``rates`` per fold and ingredient, using only the other folds."""
    ingredient_rows = recipes.filter("size(tags) > 0").withColumn(
        "ingredient", explode("ingredients")
    )

    def count_out_of_fold(df: DataFrame, keys: list[str], output_col: str) -> DataFrame:
        other_folds = expr(f"explode(array_remove(sequence(0, {folds - 1:d}), fold))")
        counts = df.groupBy("fold", *keys).count().withColumn("fold", other_folds)
        return counts.groupBy("fold", *keys).agg(F.sum("count").alias(output_col))

    keys = ["fold", "ingredient"]
    ingredient_tags = ingredient_rows.withColumn("tag", explode("tags"))
    cooccurrences = count_out_of_fold(ingredient_tags, ["ingredient", "tag"], "both")
    return (
        cooccurrences.join(
            count_out_of_fold(ingredient_rows, ["ingredient"], "uses"), keys
        )
        .groupBy(*keys)
        .agg(
            expr(
                f"collect_list(struct(tag, both / (uses + {SMOOTHING}) AS rate)) AS rates"
            )
        )
    )


def _most_common_tags(
    recipes: DataFrame, eligible: DataFrame, k: int, max_tags: int
) -> DataFrame:
    """Return fallback tags per eligible recipe, including the top ``k`` by ``other_recipes``."""
    top_tags = (
        recipes.select(explode("tags").alias("tag"))
        .groupBy("tag")
        .agg((-count("*")).alias("deficit"))
        .orderBy("deficit", "tag")
        .limit(k + max_tags)
        .agg(sort_array(collect_list(struct("deficit", "tag"))))
    )
    return (
        with_scalar(
            eligible.selectExpr("recipe_id", "nvl(tags, array()) AS own"),
            "leaders",
            top_tags,
        )
        .selectExpr("recipe_id", "own", f"inline(slice(leaders, 1, {k:d} + size(own)))")
        .selectExpr(
            "recipe_id",
            "tag",
            "-deficit - int(array_contains(own, tag)) AS other_recipes",
        )
        .filter("other_recipes > 0")
    )
