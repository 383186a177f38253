"""Clean and explode array columns, and aggregate them against a lookup table."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, explode, sort_array, transform

from pantrylens.functions import ColumnOrName
from pantrylens.functions.text import leading_term_key, normalize_key

Cleaner = Callable[[ColumnOrName], Column]


def clean_list(items: ColumnOrName, cleaner: Cleaner = normalize_key) -> Column:
    """Clean each array element and drop null and empty values, keeping duplicates."""
    return F.filter(
        transform(items, lambda item: cleaner(item)), lambda item: item != ""
    )


def clean_set(items: ColumnOrName, cleaner: Cleaner = normalize_key) -> Column:
    """Apply :func:`clean_list`, then deduplicate and sort so that equal sets are equal arrays."""
    return sort_array(array_distinct(clean_list(items, cleaner)))


def min_item_per_tag(df: DataFrame, tags_column: str, item_column: str) -> DataFrame:
    """Explode the tags and return the smallest non-null item for each ``tag``."""
    exploded = df.select(explode(tags_column).alias("tag"), item_column)
    return exploded.groupBy("tag").agg(F.min(item_column).alias(item_column))


def consolidate_lookup(
    df: DataFrame,
    name_column: str,
    id_column: str,
    measures: Sequence[str],
    keep_plain_names: bool = False,
) -> DataFrame:
    """Group a lookup table by the leading term of each name (``head``).

    Each row holds the group's smallest id as ``first_record`` and the maximum of each measure.
    """
    return df.groupBy(
        leading_term_key(name_column, keep_plain_names).alias("head")
    ).agg(
        F.min(id_column).alias("first_record"),
        *[F.max(measure).alias(measure) for measure in measures],
    )


def array_rollup(
    df: DataFrame,
    items_column: str,
    lookup: DataFrame,
    group_keys: Sequence[str],
    measures: Mapping[str, ColumnOrName],
    cleaner: Cleaner = normalize_key,
) -> DataFrame:
    """Join the cleaned array elements to ``lookup`` on ``head`` and sum the measures per group.

    Duplicate elements are counted each time they occur. Groups with no match are dropped.
    """
    elements = df.select(*group_keys, explode(items_column).alias("head")).withColumn(
        "head", cleaner("head")
    )
    sums = [F.sum(measure).alias(name) for name, measure in measures.items()]
    return elements.join(lookup, "head").groupBy(*group_keys).agg(*sums)
