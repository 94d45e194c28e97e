"""Predict which dependency bumps maintainers will merge."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.text import first_label
from fleetlens.functions.times import timestamp_ntz_literal
from fleetlens.functions.versions import extract_bumped_package
from fleetlens.models.traits import fit_weights, with_probability
from fleetlens.operators.bumps import bot_pull_requests
from fleetlens.operators.triage import with_bump_decision
from fleetlens.policy import TRIAGE, TriagePolicy
from fleetlens.sources.parquet import ParquetSource
from fleetlens.sources.scratch import new_scratch_path
from fleetlens.sources.tables import store

SCORING_DAY = date(2023, 12, 1)
# Low-cardinality features come first, so that they absorb the baseline shared by all bumps.
FEATURE_COLUMNS = ("decision", "leap", "package", "repository_url")


def with_features(bumps: DataFrame) -> DataFrame:
    """Add the triage ``decision``, the type of version change (``leap``) and the ``package``."""
    old = F.col("from_numbers")
    new = F.col("to_numbers")
    bump_types = {
        "down": new < old,
        "major": new[0] > old[0],
        "minor": new[1] > old[1],
        "patch": new >= old,
    }
    return with_bump_decision(bumps).withColumns(
        {
            "leap": first_label(bump_types, "unknown"),
            "package": extract_bumped_package("title"),
        }
    )


def train(bumps: DataFrame, day: date) -> DataFrame:
    """Fit one weight per feature value, using only bumps closed before ``day``."""
    closed = with_features(
        bumps.filter(F.col("closed_at") < timestamp_ntz_literal(day))
    )
    return fit_weights(
        closed.withColumn("label", F.isnotnull("merged_at")), FEATURE_COLUMNS
    )


def score(model: DataFrame, bumps: DataFrame) -> DataFrame:
    """Return each bump's ``merge_probability`` and observed ``merged`` label, which is null while it is open."""
    scored = with_probability(
        model, with_features(bumps), FEATURE_COLUMNS, "merge_probability"
    )
    return scored.selectExpr(
        "id",
        "IF(closed_at IS NULL, NULL, merged_at IS NOT NULL) AS merged",
        "merge_probability",
    )


def bump_merge_likelihood(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    policy: TriagePolicy = TRIAGE,
    day: date = SCORING_DAY,
) -> DataFrame:
    """Train a merge model, write it to the table ``output``, and score the bumps created on or after ``day``."""
    pull_requests = ParquetSource(spark, data_dir)["pull_requests"]
    bumps = bot_pull_requests(
        pull_requests,
        policy,
        "title",
        "repository_url",
        "created_at",
        "closed_at",
        "merged_at",
    )
    model = store(train(bumps, day), output or new_scratch_path(spark, "merge-model"))
    return score(model, bumps.filter(F.col("created_at") >= timestamp_ntz_literal(day)))
