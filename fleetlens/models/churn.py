"""Churn prediction for active installs.

An install is *active* on a day if it checked in during the previous 14 days, and has *churned* if it does not check in
during the 14 days starting on that day. The model is trained as of 14 days earlier, where the labels are already known.
"""

from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.times import timestamp_ntz_literal
from fleetlens.models import classifier
from fleetlens.operators.checkins import filter_valid_checkins
from fleetlens.operators.periods import filter_activity_window
from fleetlens.sources.parquet import ParquetSource
from fleetlens.sources.scratch import new_scratch_path

HORIZON_DAYS = 14
LOOKBACK_DAYS = 35
SCORING_DAY = date(2024, 1, 22)


def build_activity_features(checkins: DataFrame, day: date) -> DataFrame:
    """Build features from earlier check-ins, plus the ``churned`` label, for each user active on ``day``."""
    in_window = filter_activity_window(
        filter_valid_checkins(checkins), "seen_at", day, LOOKBACK_DAYS
    )
    in_window = in_window.filter(
        F.col("seen_at") < timestamp_ntz_literal(day + timedelta(HORIZON_DAYS))
    )
    age = F.datediff(F.lit(day), F.to_date("seen_at"))
    # Bit n is set if the user checked in n days earlier; bit 0 covers the entire prediction horizon.
    bits = in_window.withColumn("age", F.greatest(age, F.lit(0))).selectExpr(
        "user_id", "shiftleft(1L, age) AS bit"
    )
    activity_bitmaps = bits.groupBy("user_id").agg(F.bit_or("bit").alias("days"))

    def get_activity_bits(min_age: int, max_age: int) -> Column:
        return F.col("days").bitwiseAND((1 << max_age + 1) - (1 << min_age))

    lookback_bits = get_activity_bits(1, LOOKBACK_DAYS)
    return activity_bitmaps.filter(get_activity_bits(1, HORIZON_DAYS) != 0).select(
        "user_id",
        (get_activity_bits(0, 0) == 0).alias("churned"),
        F.log1p(F.log2(lookback_bits.bitwiseAND(-lookback_bits))).alias("days_silent"),
        F.log1p(F.floor(F.log2(lookback_bits))).alias("days_known"),
        F.log1p(F.bit_count(get_activity_bits(1, 7))).alias("days_in_week"),
        F.log1p(F.bit_count(get_activity_bits(1, HORIZON_DAYS))).alias(
            "days_in_fortnight"
        ),
        F.log1p(F.bit_count(lookback_bits)).alias("days_in_all"),
    )


def train(checkins: DataFrame, day: date) -> PipelineModel:
    """Train a churn model using only check-ins seen before ``day``."""
    examples = (
        build_activity_features(checkins, day - timedelta(HORIZON_DAYS))
        .drop("user_id")
        .withColumnRenamed("churned", "label")
    )
    vectorizer = VectorAssembler(
        inputCols=examples.drop("label").columns, outputCol="features"
    )
    return classifier.train(examples, vectorizer, blank=F.lit(0.0))


def score(model: PipelineModel, checkins: DataFrame, day: date) -> DataFrame:
    """Return the ``churn_probability`` and observed ``churned`` label for each user active on ``day``."""
    scored = classifier.with_probability(
        model, build_activity_features(checkins, day), "churn_probability"
    )
    return scored.select("user_id", "churned", "churn_probability")


def install_churn_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    day: date = SCORING_DAY,
) -> DataFrame:
    """Train a churn model, save it to the new path ``output``, and score every install active on ``day``."""
    checkins = ParquetSource(spark, data_dir)["checkins"]
    model = train(checkins, day)
    model.save(output or new_scratch_path(spark, "churn-model"))
    return score(model, checkins, day)
