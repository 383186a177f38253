"""The cutoff date for the time-based split between training and evaluation data."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

DEFAULT_CUTOFF = "2024-03-18"


def is_before_cutoff(cutoff: str, timestamp_col: str = "event_timestamp") -> Column:
    """Check whether the timestamp is before the start of the ``cutoff`` date."""
    return col(timestamp_col) < lit(cutoff).cast("timestamp_ntz")
