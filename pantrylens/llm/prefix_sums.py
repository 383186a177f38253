"""Distributed prefix sums over arbitrarily large groups, using only DataFrame operations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, struct

from pantrylens.session import shuffle_partitions
from pantrylens.sources.scratch import materialize


def with_exclusive_prefix_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add a column with the sum of ``value`` over the preceding rows in each group.

    Rows are range-partitioned by the group and order columns, so a large group spans many
    partitions. Each partition is summed independently and offset by the group's total in earlier
    partitions. Spark picks range boundaries by sampling, so the rows are materialized to give both
    steps, and any retry, the same boundaries. Null keys form their own group, and nulls sort first.
    """
    partitioned_df = df.repartitionByRange(
        shuffle_partitions(df.sparkSession), *group_cols, *order_cols
    )
    partition_key = struct(spark_partition_id().alias("_range"), *group_cols)
    partitioned_df = materialize(
        partitioned_df.withColumns({"_part": partition_key, "_value": value}), "ranges"
    )

    totals_df = partitioned_df.groupBy("_part").agg(F.sum("_value").alias("_value"))
    group_window = Window.partitionBy(*[f"_part.{key}" for key in group_cols]).orderBy(
        "_part._range"
    )
    offsets_df = materialize(
        totals_df.select("_part", _exclusive_prefix_sum(group_window).alias("_shift")),
        "shifts",
    )

    partition_window = Window.partitionBy("_part._range", *group_cols).orderBy(
        *order_cols
    )
    result_df = partitioned_df.join(offsets_df, "_part").withColumn(
        output_col, col("_shift") + _exclusive_prefix_sum(partition_window)
    )
    return result_df.drop("_part", "_value", "_shift")


def _exclusive_prefix_sum(window) -> Column:
    running_total = F.sum("_value").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return running_total - col("_value")
