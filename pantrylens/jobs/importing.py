"""Import source tables from a warehouse into catalog tables with the declared schemas."""

import uuid
from collections.abc import Mapping
from functools import reduce
from os import fspath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, isnotnull, length, lit

from pantrylens.operators.relational import total
from pantrylens.session import with_small_tasks
from pantrylens.sources.footers import FileScan
from pantrylens.sources.schemas import COLUMNS
from pantrylens.sources.scratch import create_scratch_folder
from pantrylens.sources.tables import Folder, Source, Tables

# On-disk bytes per profiling task. Distinct values can take over ten times as much space in memory,
# so tasks of Spark's default size would spill.
BYTES_PER_TASK = 8 << 20


def import_tables(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    *,
    into: str | None = None,
) -> DataFrame:
    """Import the nine sources as catalog tables with the declared schemas and profile each column.

    Tables are saved as ``<into>.<table>``, in a new database if ``into`` is omitted, with data files
    under ``target``. Arrays stored as JSON strings or variants are decoded. A table is registered in
    the catalog only after it is fully written, so a rerun writes only the missing tables.

    Value metrics cover a column's non-null values, or the non-null elements of an array column.
    """
    tables = Tables(spark, source).open_all()
    into = into or f"imported_{uuid.uuid4().hex}"
    root = fspath(target) if target else create_scratch_folder(spark, "imported")
    if not spark.catalog.databaseExists(into):
        spark.sql(
            "CREATE DATABASE IDENTIFIER(:name) LOCATION :root",
            {"name": into, "root": root},
        )
    for table, df in tables.items():
        if not spark.catalog.tableExists(f"{into}.{table}"):
            # Use a new directory per attempt to keep files from interrupted writes out of the table.
            path = f"{root}/{table}/{uuid.uuid4().hex}"
            # Parquet files can only be split across tasks at row group boundaries.
            writer = df.write.option("parquet.block.size", BYTES_PER_TASK)
            writer.saveAsTable(f"{into}.{table}", format="parquet", path=path)

    max_table_bytes = max(
        _get_stored_bytes(spark.table(f"{into}.{table}")) for table in tables
    )
    profiling_session = with_small_tasks(spark, max_table_bytes, BYTES_PER_TASK)
    profile_df = _profile_columns(
        {table: profiling_session.table(f"{into}.{table}") for table in tables}
    )
    # Collect the result (one row per declared column) and recreate it in the caller's session.
    return spark.createDataFrame(profile_df.toArrow(), profile_df.schema)


def _get_stored_bytes(rows: DataFrame) -> int:
    scan = FileScan.of(rows)
    return scan.size() if scan else 0


def _profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute statistics for all columns with a single scan of each table."""
    value_count_dfs = [_value_counts(table, df) for table, df in tables.items()]
    return (
        reduce(DataFrame.unionByName, value_count_dfs)
        .groupBy("table_name", "column_name")
        .agg(
            total("cells").alias("row_count"),
            total("nulls").alias("null_rows"),
            total("uses").alias("value_count"),
            count_if(col("uses") > 0).alias("distinct_values"),
            total(col("uses") * length("text"), col("is_text")).alias("text_length"),
        )
    )


def _value_counts(table: str, rows: DataFrame) -> DataFrame:
    """Count each distinct value of each column, using partial aggregation before the shuffle.

    Each task holds all its distinct values in memory, so grouping keys are kept compact: columns are
    identified by position, and integers and timestamps keep their native types. All other values
    are compared as strings.
    """
    column_types, stack_args = COLUMNS[table], []
    for position, (name, dtype) in enumerate(column_types.items()):
        # Adding 0 normalizes -0.0 to 0.0.
        string_expr = f"string({name} + 0D)" if dtype == "double" else f"string({name})"
        value_exprs = {
            "bigint": f"{name}, NULL, NULL",
            "timestamp_ntz": f"NULL, {name}, NULL",
            "array<string>": f"NULL, NULL, {name}",
        }.get(dtype, f"NULL, NULL, array({string_expr})")
        stack_args.append(f"{position}, {name} IS NULL, {value_exprs}")
    unpivot_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (position, is_null, number, time, texts)"
    has_value = isnotnull("number") | isnotnull("time") | isnotnull("text")
    counts_df = (
        rows.selectExpr(unpivot_expr)
        .selectExpr(
            "position",
            "is_null",
            "CAST(number AS bigint)",
            "CAST(time AS timestamp_ntz)",
            "posexplode_outer(texts) AS (place, text)",
        )
        .groupBy("position", "number", "time", "text")
        .agg(
            expr("count_if(zeroifnull(place) = 0) AS cells"),
            count_if("is_null").alias("nulls"),
            count_if(has_value).alias("uses"),
        )
    )
    # Add a placeholder row per column so that empty tables still appear in the profile.
    placeholder_df = rows.sparkSession.range(
        len(column_types), numPartitions=1
    ).selectExpr("int(id) position")
    is_text_flags = ["string" in dtype for dtype in column_types.values()]
    return counts_df.unionByName(placeholder_df, allowMissingColumns=True).withColumns(
        {
            "table_name": lit(table),
            "column_name": lit(list(column_types))[col("position")],
            "is_text": lit(is_text_flags)[col("position")],
        }
    )
