"""Arithmetic on timezone-naive (``TIMESTAMP_NTZ``) values.

``date_trunc`` and ``timestampdiff`` convert through the session time zone, which shifts wall-clock
times around daylight saving transitions. Subtracting two naive timestamps avoids this.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, to_date, trunc

from pantrylens.functions import ColumnOrName, as_column


def to_whole_seconds(timestamp: ColumnOrName) -> Column:
    """Return whole seconds since 0001-01-01, an epoch chosen so truncation always rounds down."""
    return (as_column(timestamp) - expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")).cast(
        "long"
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the second boundaries crossed, e.g. 0.9 s to 1.1 s returns 1."""
    return to_whole_seconds(end) - to_whole_seconds(start)


def time_bucket(timestamp: ColumnOrName, seconds: int) -> Column:
    """Return the index of the tumbling window of length ``seconds`` that contains the timestamp."""
    return floor(to_whole_seconds(timestamp) / seconds)


def seconds_to_interval(seconds: int) -> Column:
    """Build a day-time interval for comparing timestamps with microsecond precision."""
    return expr(f"make_dt_interval(0, 0, 0, {seconds:d})")


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before the timestamp's date."""
    return trunc(to_date(timestamp), "week")
