"""Ingredient substitution model based on co-occurrence in recipes."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from pantrylens.functions import with_non_inlined_column
from pantrylens.functions.text import ingredient_key
from pantrylens.operators.nested import clean_set
from pantrylens.operators.relational import (
    ROWS_PER_TILE,
    skew_join,
    repartition_for_fanout,
    top_k_per_group,
    total,
    with_scalar,
)
from pantrylens.session import ship_package
from pantrylens.sources.scratch import materialize
from pantrylens.sources.tables import Source, Tables

_PAIR_COLUMNS = ["ingredient", "companion"]
_TILE_COLUMNS = ["tile", "other_tile"]
_MEASURES = ("context_similarity", "together_share", "swaps")
_SCORES_SCHEMA = (
    "number long, companion_number long, context_similarity double, together_share double, "
    "swaps long, score double"
)

# Each task compares two tiles of roughly this size, processing the co-occurring ingredients
# (companions) in batches.
INGREDIENTS_PER_TILE = 1024
COMPANIONS_PER_BATCH = 1024


def ingredient_substitutes(
    spark: SparkSession, source: Source, *, k: int = 5, explain: bool = False
) -> DataFrame:
    """Suggest up to ``k`` substitutes for every ingredient, including rare ones.

    The model uses the ingredient sets of all recipes, plus home recipes if the source has them. It
    never uses recipe lineage. A good substitute occurs in similar contexts, rarely appears in the
    same recipe, and replaces the ingredient in recipe variants. ``explain`` adds these measures:

    - ``context_similarity`` is the cosine similarity of the full context vectors, where each
      co-occurring ingredient is weighted by how much more often than chance it occurs;
    - ``together_share`` is the fraction of the rarer ingredient's recipes that contain both;
    - ``swaps`` counts the dishes that are usually made with one of the two and also have an
      otherwise identical variant made with the other.

    ``score`` is ``context_similarity * (1 - together_share) * sqrt(1 + swaps)``. Every pair with a
    co-occurring ingredient in common is scored, so rankings are exact. Ties are broken by name.
    Remaining slots are backfilled with the most used ingredients, with score 0 and null measures.
    """
    tables = Tables(spark, source)
    recipes = tables["recipe"].select("ingredients")
    if "home_recipe" in tables:
        recipes = recipes.union(tables["home_recipe"].select("ingredients"))
    baskets = with_non_inlined_column(
        recipes, "ingredients", clean_set("ingredients", ingredient_key)
    )
    baskets = baskets.filter("size(ingredients) > 0").groupBy("ingredients").count()
    baskets = materialize(baskets, "baskets")

    usage = baskets.select(explode("ingredients").alias("ingredient"), "count")
    usage = materialize(
        usage.groupBy("ingredient").agg(F.sum("count").alias("uses")), "uses"
    )
    tiles = max(math.ceil(usage.count() / INGREDIENTS_PER_TILE), 1)
    usage = materialize(_index_ingredients(usage, tiles), "numbers")
    cooccurrences = materialize(
        _index_pairs(_count_cooccurrences(baskets), usage), "together"
    )
    contexts = _build_context_vectors(cooccurrences, baskets)
    relations = _build_pair_measures(
        cooccurrences, _index_pairs(_count_swaps(baskets), usage)
    )

    pairs = _tile_pairs(contexts, relations, tiles)
    tile_size = (usage.agg(F.max("number")).first()[0] or 0) // tiles + 1
    name_lookup = usage.select("number", "ingredient")
    scored = (
        materialize(_top_k_per_tile(pairs, tiles, tile_size, k), "scores")
        .join(name_lookup, "number")
        .join(name_lookup.toDF("companion_number", "companion"), "companion_number")
    )
    candidates = (
        top_k_per_group(scored, ["ingredient"], [desc("score"), "companion"], k)
        .unionByName(_most_used_candidates(usage, k), allowMissingColumns=True)
        .groupBy(*_PAIR_COLUMNS)
        .agg(*[F.max(name).alias(name) for name in (*_MEASURES, "score", "uses")])
    )
    order = [desc("score"), when(col("score") == 0, col("uses")).desc(), "companion"]
    top_k = top_k_per_group(
        candidates, ["ingredient"], order, k, rank="substitute_rank"
    )
    return top_k.selectExpr(
        "ingredient",
        "substitute_rank",
        "companion AS substitute",
        *_MEASURES * explain,
        "score",
    )


def _most_used_candidates(usage: DataFrame, k: int) -> DataFrame:
    """Pair each ingredient with at least the ``k`` most used others as fallback candidates."""
    most_used = usage.orderBy(desc("uses"), "ingredient").limit(k + 1)
    most_used = most_used.agg(
        expr("collect_list((ingredient AS companion, uses, 0D AS score))")
    )
    candidates = with_scalar(usage.select("ingredient"), "leaders", most_used)
    return candidates.selectExpr("ingredient", "inline(leaders)").filter(
        "ingredient != companion"
    )


def _index_ingredients(usage: DataFrame, tiles: int) -> DataFrame:
    """Add the index ``number = offset * tiles + tile``, with offsets in a tile ordered by name."""
    tile = pmod(xxhash64("ingredient"), lit(tiles))
    offset = row_number().over(Window.partitionBy(tile).orderBy("ingredient")) - 1
    return usage.withColumn("number", offset.cast("long") * tiles + tile)


def _count_cooccurrences(baskets: DataFrame) -> DataFrame:
    """Count the ``recipes`` containing each ingredient pair, splitting long ones across tasks."""
    tile = expr(f"explode(sequence(0, size(ingredients), {ROWS_PER_TILE}))")
    return (
        repartition_for_fanout(baskets.withColumn("tile", tile), "ingredients", "tile")
        .selectExpr("slice(ingredients, tile + 1, size(ingredients)) AS rest", "count")
        .selectExpr(
            "*", f"posexplode(slice(rest, 1, {ROWS_PER_TILE})) AS (place, ingredient)"
        )
        .withColumn("companion", expr("explode(slice(rest, place + 2, size(rest)))"))
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("count").alias("recipes"))
    )


def _build_context_vectors(cooccurrences: DataFrame, baskets: DataFrame) -> DataFrame:
    """Build L2-normalized context vectors, with a ``weight`` per positively associated companion.

    Pointwise mutual information (PMI) is multiplied by the square root of the count, so frequent
    co-occurrences outweigh coincidental ones.
    """
    (total_recipes,) = baskets.agg(total("count")).first()
    weighted_pmi = expr(
        f"sqrt(recipes) * ln(recipes * {total_recipes}D / uses / companion_uses)"
    )
    positive_pairs = _symmetrize_pairs(
        cooccurrences.select(*_PAIR_COLUMNS, weighted_pmi.alias("weight")).filter(
            "weight > 0"
        )
    )
    norms = positive_pairs.groupBy("ingredient").agg(
        expr("sqrt(sum(weight * weight)) AS length")
    )
    return positive_pairs.join(norms, "ingredient").selectExpr(
        *_PAIR_COLUMNS, "weight / length AS weight"
    )


def _count_swaps(baskets: DataFrame) -> DataFrame:
    """Count the dishes where ``ingredient`` is the most common choice and ``companion`` a variant.

    A dish is the non-empty set left after removing one ingredient from a basket. Variants are
    paired only with the most common choice, so the cost is linear in the number of variants.
    """
    basket_hash = expr(
        "aggregate(ingredients, 0L, (so_far, name) -> so_far ^ xxhash64(name))"
    )
    variants = (
        with_non_inlined_column(
            baskets.filter("size(ingredients) > 1"), "whole", basket_hash
        )
        .selectExpr("whole", "count", "explode(ingredients) AS companion")
        .selectExpr("whole ^ xxhash64(companion) AS dish", "count", "companion")
    )
    most_common = F.min(struct(-col("count"), "companion"))["companion"].alias(
        "ingredient"
    )
    dishes = variants.groupBy("dish").agg(most_common, count("*").alias("choices"))
    return (
        skew_join(variants, dishes.filter("choices > 1"), ["dish"])
        .filter("ingredient != companion")
        .groupBy(*_PAIR_COLUMNS)
        .agg(count("*").alias("swaps"))
    )


def _build_pair_measures(cooccurrences: DataFrame, swaps: DataFrame) -> DataFrame:
    """Return partial rows that sum to each pair's ``together_share`` and ``swaps``, if nonzero."""
    share_expr = "recipes / least(uses, companion_uses) AS together_share"
    shares = cooccurrences.selectExpr(*_PAIR_COLUMNS, share_expr, "0L AS swaps")
    return _symmetrize_pairs(
        shares.union(swaps.selectExpr(*_PAIR_COLUMNS, "0D", "swaps"))
    )


def _top_k_per_tile(pairs: DataFrame, tiles: int, tile_size: int, k: int) -> DataFrame:
    """Return each ingredient's top ``k`` substitutes per tile, a superset of its global top ``k``."""
    ship_package(pairs.sparkSession)

    def score_group(
        key: tuple[pa.Scalar, ...], rows: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from _score_tiles(
            rows, key[0].as_py(), key[1].as_py(), tiles, tile_size, k
        ).to_batches()

    return (
        repartition_for_fanout(pairs, *_TILE_COLUMNS)
        .groupBy(*_TILE_COLUMNS)
        .applyInArrow(score_group, _SCORES_SCHEMA)
    )


def _tile_pairs(contexts: DataFrame, relations: DataFrame, tiles: int) -> DataFrame:
    """Return one row per tile pair and shared companion, plus the tile pair's ``relations``.

    A very common companion therefore produces a row per tile pair instead of per ingredient pair.
    Scores are symmetric, so each unordered tile pair is emitted once and covers both directions.
    """
    tile = expr(f"ingredient % {tiles:d} AS tile")
    postings = (
        contexts.groupBy("companion", tile)
        .agg(
            expr(
                f"collect_list((int(ingredient DIV {tiles:d}) AS place, weight)) AS held"
            )
        )
        .selectExpr(
            "companion", "tile", "held.place AS places", "held.weight AS weights"
        )
    )
    postings = materialize(postings, "contexts")
    other_postings = postings.toDF(
        "companion", "other_tile", "other_places", "other_weights"
    )
    shared = repartition_for_fanout(postings, "companion").join(
        other_postings.hint("merge"), "companion"
    )
    relations = relations.select(
        "*", tile, expr(f"companion % {tiles:d} AS other_tile")
    )
    return shared.unionByName(relations, allowMissingColumns=True).filter(
        "tile <= other_tile"
    )


def _score_tiles(
    batches: Iterator[pa.RecordBatch],
    tile: int,
    other_tile: int,
    tiles: int,
    tile_size: int,
    k: int,
) -> pa.Table:
    """Return the top ``k`` substitutes in the opposite tile for each ingredient of either tile.

    Batches are accumulated incrementally, so memory use does not grow with the number of shared
    companions.
    """
    similarity, share = np.zeros((2, tile_size, tile_size))
    swaps = np.zeros((tile_size, tile_size), np.int64)
    for batch in batches:
        shared, relations = (
            batch.filter(batch[name].is_valid()) for name in ("places", "swaps")
        )
        for start in range(0, len(shared), COMPANIONS_PER_BATCH):
            chunk = shared.slice(start, COMPANIONS_PER_BATCH)
            left = _to_dense_matrix(chunk["places"], chunk["weights"], tile_size)
            similarity += left.T @ _to_dense_matrix(
                chunk["other_places"], chunk["other_weights"], tile_size
            )
        indices = tuple(relations[name].to_numpy() // tiles for name in _PAIR_COLUMNS)
        np.add.at(share, indices, relations["together_share"].to_numpy())
        np.add.at(swaps, indices, relations["swaps"].to_numpy())

    # Round so that floating-point summation order does not affect tie-breaking.
    similarity = similarity.round(9)
    if tile == other_tile:
        np.fill_diagonal(similarity, 0)
    score = similarity * (1 - share) * np.sqrt(1 + swaps)

    measures = dict(zip([*_MEASURES, "score"], [similarity, share, swaps, score]))
    rows, columns = (
        np.arange(n) * tiles + tile_id
        for n, tile_id in zip(score.shape, (tile, other_tile))
    )
    results = [_top_k_per_row(rows, columns, measures, k)]
    if tile != other_tile:
        results.append(
            _top_k_per_row(columns, rows, {n: m.T for n, m in measures.items()}, k)
        )
    return pa.concat_tables(results)


def _top_k_per_row(
    rows: np.ndarray, columns: np.ndarray, measures: dict[str, np.ndarray], k: int
) -> pa.Table:
    top_indices = np.argsort(-measures["score"], axis=1, kind="stable")[:, :k]
    row, rank = np.nonzero(
        np.take_along_axis(measures["score"], top_indices, axis=1) > 0
    )
    column = top_indices[row, rank]
    pair_ids = {"number": rows[row], "companion_number": columns[column]}
    return pa.table(
        pair_ids | {name: matrix[row, column] for name, matrix in measures.items()}
    )


def _to_dense_matrix(indices: pa.Array, weights: pa.Array, width: int) -> np.ndarray:
    matrix = np.zeros((len(indices), width))
    rows = np.repeat(np.arange(len(indices)), pc.list_value_length(indices).to_numpy())
    matrix[rows, pc.list_flatten(indices).to_numpy()] = pc.list_flatten(
        weights
    ).to_numpy()
    return matrix


def _index_pairs(pairs: DataFrame, usage: DataFrame) -> DataFrame:
    """Inner-join both sides of each pair to ``usage``, adding counts and replacing names with indices."""
    companion_usage = usage.toDF("companion", "companion_uses", "companion_number")
    joined = (
        pairs.join(usage, "ingredient")
        .join(companion_usage, "companion")
        .drop(*_PAIR_COLUMNS)
    )
    return joined.withColumnsRenamed(
        {"number": "ingredient", "companion_number": "companion"}
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    stack_expr = "stack(2, ingredient, companion, companion, ingredient) AS (a, b)"
    return (
        pairs.selectExpr("*", stack_expr)
        .drop(*_PAIR_COLUMNS)
        .withColumnsRenamed(dict(zip("ab", _PAIR_COLUMNS)))
    )
