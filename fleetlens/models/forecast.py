"""Forecast each module's daily users as its recent level times a weekday seasonality factor shared by all modules.

Both are medians, so outages and spikes in the history do not carry over into the forecast.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.operators.history import daily_values
from fleetlens.operators.rows import top_per_group
from fleetlens.sources.parquet import ParquetSource

LEVEL_DAYS = 7
FIRST_FORECAST_DAY = date(2024, 1, 23)


def weekday_factors(daily_usage: DataFrame) -> DataFrame:
    """Compute a ``factor`` for each ``weekday`` with data: the median ratio of its total to a rolling baseline."""
    totals = (
        daily_usage.groupBy("day")
        .agg(F.sum("value").alias("total"))
        .filter("total > 0")
    )
    # The unpartitioned window has only one row per day. A rolling baseline removes the trend from the factors.
    rolling_window = Window.orderBy(F.unix_date("day")).rangeBetween(-7, 7)
    ratios = totals.withColumn(
        "ratio", F.col("total") / F.percentile("total", 0.75).over(rolling_window)
    )
    return ratios.groupBy(F.weekday("day").alias("weekday")).agg(
        F.median("ratio").alias("factor")
    )


def forecast(daily_usage: DataFrame, start_day: date, days: int) -> DataFrame:
    """Forecast ``days`` days from ``start_day``, using only the ``module, day, value`` rows before that date."""
    history = daily_usage.filter(F.col("day") < start_day)
    # Safe to broadcast: at most seven rows.
    factors = F.broadcast(weekday_factors(history))

    def with_factor(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("weekday", F.weekday("day"))
            .join(factors, "weekday", "left")
            .fillna(1.0, ["factor"])
        )

    recent = with_factor(
        top_per_group(history, ["module"], [F.desc("day")], LEVEL_DAYS)
    )
    levels = recent.groupBy("module").agg(F.expr("median(value / factor) AS level"))
    horizon = levels.withColumn(
        "day",
        F.explode(F.sequence(F.lit(start_day), F.lit(start_day + timedelta(days - 1)))),
    )
    return with_factor(horizon).selectExpr(
        "module", "day", "rint(level * factor) AS forecast"
    )


def module_usage_forecast(
    spark: SparkSession, data_dir: str, day: date = FIRST_FORECAST_DAY, days: int = 7
) -> DataFrame:
    """Forecast each module's daily users starting on ``day``, alongside the actual values where available."""
    history = ParquetSource(spark, data_dir)["module_history"].filter("type = '1day'")
    daily_usage = daily_values(history).selectExpr(
        "module", "snapshot_date AS day", "user_count AS value"
    )
    with_actuals = forecast(daily_usage, day, days).join(
        daily_usage.filter(F.col("day") >= day), ["module", "day"], "left"
    )
    return with_actuals.selectExpr("module", "day", "value AS actual", "forecast")
