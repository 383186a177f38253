"""Prune reads of a stored table to the rows affected by an incremental update.

The affected dates or hours, whose number is bounded by the calendar, are collected and inlined as
filter literals so that Spark can skip the other files.
"""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, to_date

ARRIVAL_COLUMNS = ["received_date", "received_hour"]

# Incorrect clocks can spread an update over thousands of days, too many for a single predicate.
_PERIODS_PER_FILTER = 32


def filter_date_ranges(
    stored: DataFrame,
    date_column: str,
    periods: DataFrame,
    end_date_column: str | None = None,
) -> DataFrame:
    """Keep rows whose date falls in one of the ``periods``, given as inclusive start and end dates.

    With ``end_date_column``, a row's date range only has to overlap a period. A period of nulls
    selects rows with a null date. If there are too many periods, the closest ones are merged, so
    the result also includes the whole days between them.
    """
    date_ranges = periods.toDF("first", "last").distinct().collect()
    predicate = isnull(date_column) & lit(
        any(period.first is None for period in date_ranges)
    )
    for start, end in _coalesce_periods(
        [period for period in date_ranges if period.first]
    ):
        predicate |= (col(end_date_column or date_column) >= _date_literal(start)) & (
            col(date_column) <= _date_literal(end)
        )
    return stored.filter(predicate)


def with_arrival_columns(events: DataFrame) -> DataFrame:
    """Add the date and hour of ``received_at``, used by :func:`deduplicate_new_events`."""
    return events.withColumns(
        {
            "received_date": to_date("received_at"),
            "received_hour": F.hour("received_at"),
        }
    )


def deduplicate_new_events(events: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Deduplicate ``events`` and drop those whose id is already in ``stored``.

    Both inputs need the columns from :func:`with_arrival_columns`. A duplicate has the same
    ``received_at`` as its original, however late it is loaded, so only stored events from the same
    hours can match and the cost does not grow with history.
    """
    if stored is None:
        return events.distinct()
    arrivals = events.select(*ARRIVAL_COLUMNS).distinct().collect()
    dates = [_date_literal(day) for day in sorted({day for day, _ in arrivals})]
    hours = sorted({hour for _, hour in arrivals})
    arrival_filter = col("received_date").isin(dates) & col("received_hour").isin(hours)
    return events.distinct().join(
        stored.filter(arrival_filter), "event_id", "left_anti"
    )


def _coalesce_periods(
    periods: list[tuple[datetime.date, datetime.date]],
) -> list[list[datetime.date]]:
    """Merge periods into at most ``_PERIODS_PER_FILTER`` ranges, keeping only the widest gaps."""
    merged: list[list[datetime.date]] = []
    for start, end in sorted(periods):
        if merged and (start - merged[-1][1]).days <= 1:
            merged[-1][1] = max(merged[-1][1], end)
            continue
        merged.append([start, end])
        if len(merged) > _PERIODS_PER_FILTER:
            min_gap_index = min(
                range(1, len(merged)), key=lambda i: merged[i][0] - merged[i - 1][1]
            )
            merged[min_gap_index - 1][1] = merged.pop(min_gap_index)[1]
    return merged


def _date_literal(day: datetime.date) -> Column:
    return lit(day.isoformat()).cast("date")
