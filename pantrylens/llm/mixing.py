"""Mix sources according to target weights, using only DataFrame operations.

Each source is allocated a word budget and is read in full epochs while the budget allows. For the
final partial epoch, its documents are ordered by a pseudorandom hash key, and prefix sums of their
sizes locate the cutoff: the document that exceeds the budget is truncated at that word.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    sequence,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from pantrylens.llm.frames import columns_except
from pantrylens.llm.prefix_sums import with_exclusive_prefix_sum
from pantrylens.llm.words import SPACE, WORD
from pantrylens.operators.relational import (
    collapse_duplicates,
    expand_duplicates,
    total,
)
from pantrylens.sources.scratch import materialize

# A mapping by source name, or a sequence cycled over the sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]


def plan_mixture(
    docs: DataFrame,
    weights: Weights,
    scale: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source`` per row.

    Sizes are word counts. A budget of ``scale`` times the total word count is split across sources
    by weight. Each target is capped at ``max_epochs`` times its source's size, and the excess is
    redistributed to the other sources. ``taken`` is the number of words the row contributes across
    all epochs; per source it sums to the rounded target.

    Null or blank texts have size 0, a null source is treated as its own source, and sources missing
    from a weights mapping get no budget. Duplicate rows and rows with a null id are each counted
    and returned, and long texts are counted in full. Other columns are ignored, and empty input
    produces empty output. The result is deterministic for the same rows and ``seed``.
    """
    plan_df = _allocate_epochs(
        _with_size_and_key(docs, seed), weights, scale, max_epochs
    )
    expanded_df = expand_duplicates(plan_df)
    words_taken = col("epochs") * col("size") + _last_epoch_words()
    return expanded_df.select(
        "doc_id", "size", "source_size", "target", words_taken.alias("taken"), "source"
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    scale: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Build the mixture from :func:`plan_mixture`, emitting each row once per ``epoch`` it is in.

    Epochs are numbered from 1. At most one text per source is truncated, at a word boundary, and
    rows with no words are dropped. Other columns are preserved, but an existing ``epoch`` column is
    replaced.
    """
    keyed_df = _with_size_and_key(
        docs, seed, struct(*columns_except(docs, ["epoch"])).alias("row")
    )
    plan_df = _allocate_epochs(keyed_df, weights, scale, max_epochs).filter(
        "size > 0 AND (epochs > 0 OR room > 0)"
    )
    plan_df = materialize(
        plan_df.select("key", "size", "copies", "epochs", "room"), "mixture"
    )

    payload_df = keyed_df.select("key", "row")
    selected_df = payload_df.join(plan_df.filter("copies = 1"), "key").withColumn(
        "copy", lit(1)
    )
    duplicate_plan_df = plan_df.filter("copies > 1")
    if not duplicate_plan_df.isEmpty():
        duplicates_df = payload_df.join(duplicate_plan_df, "key").withColumn(
            "tie", monotonically_increasing_id()
        )
        duplicates_df = with_exclusive_prefix_sum(
            materialize(duplicates_df, "copies"), ["key"], ["tie"], lit(1), "copy"
        )
        selected_df = selected_df.unionByName(
            duplicates_df.withColumn("copy", col("copy") + 1).drop("tie")
        )

    n_epochs = col("epochs") + (col("rest") > 0).cast("long")
    selected_df = selected_df.withColumn("rest", _last_epoch_words()).filter(
        n_epochs > 0
    )
    selected_df = selected_df.withColumn("epoch", explode(sequence(lit(1), n_epochs)))
    words = regexp_extract_all("row.text", lit(f"\\G{SPACE}*{WORD}"), 0)
    is_truncated = (col("epoch") > col("epochs")) & (col("rest") < col("size"))
    truncated_text = when(
        is_truncated, array_join(F.slice(words, 1, col("rest").cast("int")), "")
    )
    row = col("row").withField("text", coalesce(truncated_text, "row.text"))
    return selected_df.select(row.alias("row"), "epoch").select("row.*", "epoch")


def _with_size_and_key(docs: DataFrame, seed: int, *extra_cols: Column) -> DataFrame:
    """Compute each row's word count and a seeded 128-bit hash key, which duplicate rows share."""
    key_fields = struct(lit(seed).alias("seed"), "doc_id", "source", xxhash64("text"))
    return docs.select(
        "doc_id",
        "source",
        unhex(md5(to_json(key_fields))).alias("key"),
        coalesce(regexp_count("text", lit(WORD)), lit(0)).cast("long").alias("size"),
        *extra_cols,
    )


def _allocate_epochs(
    keyed_df: DataFrame, weights: Weights, scale: float, max_epochs: float
) -> DataFrame:
    """Compute ``copies``, full ``epochs`` and remaining partial-epoch budget (``room``) per key."""
    if scale < 0 or max_epochs < 0:
        raise ValueError("scale and max_epochs must not be negative")
    sizes_df = materialize(
        collapse_duplicates(keyed_df.select("doc_id", "source", "key", "size")), "sizes"
    )
    word_count = col("size") * col("copies")
    sources_df = materialize(
        sizes_df.groupBy("source").agg(F.sum(word_count).alias("source_size")),
        "sources",
    )
    targets_df = _with_targets(_with_weights(sources_df, weights), scale, max_epochs)
    budgets_df = targets_df.withColumn(
        "budget", F.round("target").cast("long")
    ).selectExpr(
        "source AS budgeted",
        "source_size",
        "target",
        "budget DIV greatest(source_size, 1) AS epochs",
        "budget % greatest(source_size, 1) AS partial",
    )
    return (
        with_exclusive_prefix_sum(sizes_df, ["source"], ["key"], word_count, "before")
        .join(budgets_df, col("source").eqNullSafe(col("budgeted")))
        .withColumn("room", col("partial") - col("before"))
    )


def _last_epoch_words() -> Column:
    remaining_budget = col("room") - (col("copy") - 1) * col("size")
    return greatest(lit(0), least("size", remaining_budget))


def _with_weights(sources_df: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("Give at least one weight, and none below 0")
    if isinstance(weights, Mapping):
        cases = [
            when(col("source").eqNullSafe(name), float(w))
            for name, w in weights.items()
        ]
        return sources_df.withColumn("weight", coalesce(*cases, lit(0.0)))
    flagged_df = sources_df.withColumn("unnamed", isnull("source"))
    ranked_df = with_exclusive_prefix_sum(
        flagged_df, [], ["unnamed", "source"], lit(1), "rank"
    )
    weight = lit([float(value) for value in values])[
        (col("rank") % len(values)).cast("int")
    ]
    return materialize(
        ranked_df.select("source", "source_size", weight.alias("weight")), "weights"
    )


def _with_targets(sources_df: DataFrame, scale: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target`` word count by water-filling.

    The words per unit of weight are raised until the uncapped sources absorb the remaining budget.
    """
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        total_words, capped_words, uncapped_weight = sources_df.agg(
            total("source_size"), total(cap, is_capped), total(weight, ~is_capped)
        ).first()
        next_level = (
            (scale * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources_df.withColumn("target", least(cap, weight * level))
        level = next_level
