"""Column expressions that use only built-in Spark functions, so execution stays in the JVM."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def with_non_inlined_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column and prevent downstream filters from re-evaluating it.

    Spark pushes a predicate through a projection by inlining the projected expression. It does
    not push one through a generator, even if the generator emits exactly one row.
    """
    return df.withColumn(name, explode(array(value)))
