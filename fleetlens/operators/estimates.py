"""Sketch-based counts for fleets where shuffling every user is too expensive.

Distinct counts use theta sketches, which keep a bounded number of a set's smallest hashes. They are exact for small
sets, mergeable, and depend only on the set, so duplicates and row order do not affect an estimate.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.times import MAX_PERIOD_DAYS, PERIOD_DAYS, is_within_lookback
from fleetlens.operators import usage
from fleetlens.operators.checkins import filter_valid_checkins
from fleetlens.operators.periods import filter_rolling_window, stack_periods
from fleetlens.policy import UsagePolicy

# 2^13 hashes take 64 KiB and give a standard error of about 1.1%.
SKETCH_BITS = 13


def approx_users_by_module(
    known_modules: DataFrame, module_usage: DataFrame, policy: UsagePolicy
) -> DataFrame:
    """Estimate distinct users per catalogued module and period. The estimate is 0 if and only if there are none."""

    def build_period_sketch(days: int) -> Column:
        return F.theta_sketch_agg(
            F.when(
                is_within_lookback("last_seen", policy.as_of, days), F.col("user_id")
            ),
            SKETCH_BITS,
        )

    estimates = _estimate_per_period(build_period_sketch)
    counts = (
        usage.recent_module_usage(known_modules, module_usage, policy)
        .groupBy("module")
        .agg(*estimates)
    )
    return usage.zero_fill_unused_modules(
        usage.filter_module_catalog(known_modules, policy), counts, "user_estimate"
    )


def daily_install_sketches(
    checkins: DataFrame, policy: UsagePolicy, start_date: date, end_date: date
) -> DataFrame:
    """Build a user ``sketch`` per ``day`` and ``platform``, covering the lookback window of every snapshot date."""
    in_window = filter_rolling_window(
        usage.filter_by_product(filter_valid_checkins(checkins), policy),
        "seen_at",
        start_date,
        end_date,
    )
    by_day = in_window.groupBy("day", F.col("os_platform").alias("platform"))
    return by_day.agg(F.theta_sketch_agg("user_id", SKETCH_BITS).alias("sketch"))


def rolling_install_estimates(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct users per snapshot date, period and platform by merging daily sketches."""

    def merge_period_sketches(days: int) -> Column:
        return F.theta_union_agg(
            F.when(F.col("age") <= days, F.col("sketch")), SKETCH_BITS
        )

    exploded = sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(MAX_PERIOD_DAYS)))
    )
    snapshots = exploded.withColumn("snapshot_date", F.date_add("day", "age"))
    grouped = snapshots.filter(
        F.col("snapshot_date").between(start_date, end_date)
    ).groupBy("snapshot_date", "platform")
    stacked = stack_periods(
        grouped.agg(*_estimate_per_period(merge_period_sketches)), "user_estimate"
    )
    return stacked.select("snapshot_date", "type", "platform", "user_estimate")


def heavy_hitters(checkins: DataFrame, min_percent: float) -> DataFrame:
    """Return users that account for at least ``min_percent`` of check-in rows, with their row count and the total.

    The first scan uses a fixed number of counters per task to find a small candidate set with no false negatives.
    The second scan computes exact counts for the candidates. Neither scan shuffles the remaining users.
    """
    user_ids = checkins.select("user_id").dropna()
    candidates = user_ids.freqItems(["user_id"], min_percent / 100 / 2).first()[0]
    counts = user_ids.groupBy(
        F.when(F.col("user_id").isin(candidates), F.col("user_id")).alias("user_id")
    ).count()
    # The collected list is small: one row per candidate plus one for all other users.
    totals = counts.agg(
        F.collect_list(F.struct("user_id", "count")).alias("counts"),
        F.sum("count").alias("total"),
    )
    candidate_counts = totals.selectExpr(
        "inline(counts) AS (user_id, row_estimate)", "total AS total_rows"
    ).dropna()
    return candidate_counts.filter(
        F.col("row_estimate") * 100 >= F.col("total_rows") * min_percent
    )


def _estimate_per_period(sketch_fn: Callable[[int], Column]) -> list[Column]:
    return [
        F.theta_sketch_estimate(sketch_fn(days)).alias(label)
        for label, days in PERIOD_DAYS.items()
    ]
