"""Forecast daily active customers."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    lit,
    posexplode,
    to_date,
    zeroifnull,
)

from pantrylens.functions.text import normalize_key
from pantrylens.models.cutoff import DEFAULT_CUTOFF, is_before_cutoff
from pantrylens.sources.scratch import materialize
from pantrylens.sources.tables import Source, Tables

# Typical relative week-to-week variation in a weekday's total, excluding Poisson noise.
TYPICAL_DEVIATION = 0.15

# Prior strengths for shrinking towards zero trend (equivalent to three weeks of data) and towards
# no weekday seasonality (in days).
TREND_PRIOR = 770
WEEKDAY_PRIOR = 0.5


def state_traffic_forecast(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: str = DEFAULT_CUTOFF,
    half_life_days: int = 56
) -> DataFrame:
    """Forecast daily active customers per state for the week starting at ``cutoff``, with actuals.

    Each customer is assigned to the alphabetically first of their address states found in
    ``us_cities``. State-level series are too noisy to fit, so trend and weekday seasonality are
    fitted nationally and allocated by each state's share. All history is used, with weights that
    halve every ``half_life_days``. Days with no active customers are treated as missing data.
    """
    start_date = date.fromisoformat(cutoff)
    active_df = materialize(
        _count_active_by_state(Tables(spark, source), start_date), "active-customers"
    )
    history_df = active_df.filter("day < 0")
    daily_totals = history_df.groupBy("day").sum("customers").orderBy(
        "day"
    ).collect() or [(-1, 1)]
    days, totals = np.array(daily_totals).T
    weights = 0.5 ** ((days[-1] - days) / half_life_days)
    factors = (_forecast_next_week(days, totals, weights) / (weights @ totals)).tolist()
    decay_weight = F.pow(0.5, (int(days[-1]) - col("day")) / half_life_days)
    return (
        history_df.groupBy("state")
        .agg(F.sum(decay_weight * col("customers")).alias("weight"))
        .select("*", posexplode(lit(factors)).alias("day", "factor"))
        .join(active_df, ["state", "day"], "left")
        .select(
            "state",
            date_add(lit(cutoff).cast("date"), "day").alias("forecast_date"),
            zeroifnull("customers").alias("actual_customers"),
            (col("weight") * col("factor")).alias("forecast_customers"),
        )
    )


def _count_active_by_state(tables: Tables, start_date: date) -> DataFrame:
    """Count active ``customers`` by ``state`` and ``day``, where day 0 is the first forecast day."""
    states_df = (
        tables["us_cities"]
        .select(normalize_key("state_abbr").alias("state"))
        .distinct()
    )
    customer_states_df = (
        tables["customer_address"]
        .withColumn("state", normalize_key("customer_state"))
        .join(states_df, "state", "left_semi")
        .groupBy("customer_id")
        .agg(F.min("state").alias("state"))
    )
    day_offset = datediff(to_date("event_timestamp"), lit(start_date.isoformat()))
    return (
        tables["website_activity"]
        .filter(is_before_cutoff((start_date + timedelta(weeks=1)).isoformat()))
        .select("customer_id", day_offset.alias("day"))
        .distinct()
        .join(customer_states_df, "customer_id")
        .groupBy("state", "day")
        .agg(count("*").alias("customers"))
    )


def _forecast_next_week(
    days: np.ndarray, totals: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Forecast the next seven daily totals as a linear trend times weekday seasonality.

    ``days`` holds negative day offsets in ascending order. Both components are shrunk towards no
    effect, more strongly when there is less history.
    """
    weekday, totals = days % 7, totals.astype(float)
    for mask in (weekday == day_of_week for day_of_week in np.unique(weekday)):
        # Clip outliers (campaigns, outages, bad clocks) to a band around the weekday's median.
        median = _weighted_median(totals[mask], weights[mask])
        tolerance = TYPICAL_DEVIATION * median + 3 * np.sqrt(median + 1)
        totals[mask] = totals[mask].clip(median - tolerance, median + tolerance)

    level = np.average(totals, weights=weights)
    mean_day = np.average(days, weights=weights)
    centered_days = days - mean_day
    slope = (
        weights
        @ (centered_days * (totals - level))
        / (weights @ centered_days**2 + TREND_PRIOR)
    )
    trend = np.maximum(level + slope * centered_days, 0)
    prior = WEEKDAY_PRIOR * level
    observed, expected = (
        np.bincount(weekday, weights * values, 7) for values in (totals, trend)
    )
    # The trend is not extrapolated across missing days at the end of the history.
    trend_forecast = level + slope * (days[-1] + 1 + np.arange(7) - mean_day)
    return np.maximum(trend_forecast, 0) * (observed + prior) / (expected + prior)


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    order = np.argsort(values)
    return values[order[np.searchsorted(np.cumsum(weights[order]), weights.sum() / 2)]]
