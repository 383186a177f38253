"""Count data quality violations that silently drop or duplicate rows in the reports."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from pantrylens.functions.numbers import parse_quantity
from pantrylens.functions.payload import with_payload_fields
from pantrylens.operators.geocoding import PLACE_KEYS, canonical_places, geocode
from pantrylens.operators.relational import any_null, total
from pantrylens.sources.tables import Source, Tables

# Maps each foreign key column to the table it references.
FOREIGN_KEY_TABLES = {"customer_id": "customer_data", "tag_id": "recipe_tags"}

# These tables have wide rows and their own ID column. Duplicates are detected by ID and row hash
# to avoid shuffling the text columns.
WIDE_TABLES = ("recipe", "website_activity")


def validate_sources(spark: SparkSession, source: Source) -> DataFrame:
    """Validate each table's schema, then count null IDs and duplicate, orphan and invalid rows.

    Orphan rows reference a customer or tag that does not exist. Invalid rows (``unusable_rows``)
    are gazetteer entries containing a null, addresses and suppliers that cannot be geocoded,
    recipes without ingredients, foods whose fat content cannot be parsed as grams, and events
    missing a session ID, timestamp or parseable payload.
    """
    tables = Tables(spark, source)
    return reduce(
        DataFrame.unionByName,
        [_count_violations(tables, name) for name in tables.open_all()],
    )


def _count_violations(tables: Tables, table_name: str) -> DataFrame:
    columns = tables[table_name].columns
    foreign_keys = [
        key
        for key, parent in FOREIGN_KEY_TABLES.items()
        if key in columns and parent != table_name
    ]
    dedup_columns = (
        [columns[0], xxhash64(*columns)] if table_name in WIDE_TABLES else columns
    )
    counts_df = (
        _flag_invalid_rows(tables, table_name)
        .groupBy(*foreign_keys)
        .agg(
            count("*").alias("rows"),
            count_if(isnull(columns[0])).alias("null_ids"),
            count_distinct(struct(*dedup_columns)).alias("different"),
            count_if("unusable").alias("unusable"),
        )
    )
    is_orphan = lit(False)
    for key in foreign_keys:
        parent_keys_df = tables[FOREIGN_KEY_TABLES[key]].selectExpr(
            key, f"true AS known_{key}"
        )
        counts_df = counts_df.join(parent_keys_df, key, "left")
        is_orphan |= isnotnull(key) & isnull(f"known_{key}")
    return counts_df.agg(
        lit(table_name).alias("table_name"),
        total("rows").alias("row_count"),
        total("null_ids").alias("null_ids"),
        total(col("rows") - col("different")).alias("repeated_rows"),
        total("rows", is_orphan).alias("orphan_rows"),
        total("unusable").alias("unusable_rows"),
    )


def _flag_invalid_rows(tables: Tables, table_name: str) -> DataFrame:
    df = tables[table_name]
    match table_name:
        case "us_cities":
            is_invalid = any_null(df)
        case "customer_address" | "supplier_info":
            places_df = canonical_places(tables["us_cities"]).select(
                *PLACE_KEYS, "city_id"
            )
            city_col, state_col = df.columns[-2:]
            df = geocode(df, places_df, city_col, state_col, "left")
            is_invalid = isnull("city_id")
        case "recipe":
            is_invalid = zeroifnull(array_size("ingredients")) == 0
        case "nutrition":
            is_invalid = parse_quantity("total_fat", "g").isNull()
        case "website_activity":
            df = with_payload_fields(df, "event")
            is_invalid = expr(
                "session_id IS NULL OR event_timestamp IS NULL OR NOT readable"
            )
        case _:
            is_invalid = lit(False)
    return df.withColumn("unusable", is_invalid)
