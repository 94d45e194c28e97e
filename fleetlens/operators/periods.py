"""Single-scan counts over the overlapping 1, 7 and 30 day periods."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.text import all_labels
from fleetlens.functions.times import (
    MAX_PERIOD_DAYS,
    PERIOD_DAYS,
    PERIODS,
    is_within_lookback,
    timestamp_ntz_literal,
)


def filter_activity_window(
    df: DataFrame, time_col: str, as_of: date, days: int = MAX_PERIOD_DAYS
) -> DataFrame:
    """Keep rows with a timestamp at or after midnight ``days`` days before ``as_of``."""
    return df.filter(is_within_lookback(time_col, as_of, days))


def explode_periods(df: DataFrame, time_col: str, as_of: date) -> DataFrame:
    """Explode each row into one row per period it falls in, with the period label in ``type``."""
    periods = all_labels(
        {
            label: is_within_lookback(time_col, as_of, days)
            for label, days in PERIOD_DAYS.items()
        }
    )
    return filter_activity_window(df, time_col, as_of).select(
        F.explode(periods).alias("type"), "*"
    )


def count_per_period(
    df: DataFrame, keys: Sequence[str], time_col: str, as_of: date
) -> DataFrame:
    """Return one row per key with a count column named after each period, without exploding the input."""
    counts = [
        F.count_if(is_within_lookback(time_col, as_of, days)).alias(label)
        for label, days in PERIOD_DAYS.items()
    ]
    return filter_activity_window(df, time_col, as_of).groupBy(*keys).agg(*counts)


def stack_periods(
    counts: DataFrame, value_col: str, keep_zeros: bool = False
) -> DataFrame:
    """Unpivot the period columns into rows of ``type``, the remaining columns and a count named ``value_col``."""
    keys = [column for column in counts.columns if column not in PERIODS]
    stacked = counts.unpivot(keys, PERIODS, "type", value_col).select(
        "type", *keys, value_col
    )
    return stacked if keep_zeros else stacked.filter(F.col(value_col) > 0)


def filter_rolling_window(
    df: DataFrame, time_col: str, start_date: date, end_date: date
) -> DataFrame:
    """Keep rows in the lookback window of any snapshot date from ``start_date`` to ``end_date``, and add ``day``."""
    in_window = filter_activity_window(df, time_col, start_date).filter(
        F.col(time_col) < timestamp_ntz_literal(end_date + timedelta(1))
    )
    return in_window.withColumn("day", F.to_date(time_col))


def count_observations(
    observations: DataFrame, entity_keys: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Count observations by ``keys``, ``day`` and ``until``, the last date they count as their entity's latest.

    The input must have at most one row per entity and day, which bounds the window partition size.
    """
    next_day = F.lead("day").over(Window.partitionBy(*entity_keys).orderBy("day"))
    valid_until = F.least(F.date_sub(next_day, 1), F.date_add("day", MAX_PERIOD_DAYS))
    return (
        observations.withColumn("until", valid_until)
        .groupBy(*keys, "day", "until")
        .count()
    )


def rolling_counts(
    observation_counts: DataFrame, keys: Sequence[str], start_date: date, end_date: date
) -> DataFrame:
    """Compute exact distinct entity counts per snapshot date, period and key from ``count_observations`` output.

    Only an entity's latest observation counts on any given date, so the distinct counts reduce to simple sums.
    """
    start = F.greatest("day", F.lit(start_date))
    end = F.least("until", F.lit(end_date))
    snapshots = observation_counts.filter(start <= end).withColumn(
        "snapshot_date", F.explode(F.sequence(start, end))
    )
    age_days = F.datediff("snapshot_date", "day")
    sums = [
        F.sum(F.when(age_days <= days, F.col("count"))).alias(label)
        for label, days in PERIOD_DAYS.items()
    ]
    counts = stack_periods(
        snapshots.groupBy("snapshot_date", *keys).agg(*sums), "user_count"
    )
    return counts.select("snapshot_date", "type", *keys, "user_count")
