"""Logistic regression over categorical features, with weights kept in a DataFrame to support any cardinality."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.models.classifier import DECIMALS, PRIOR_STRENGTH
from fleetlens.operators.rows import skew_join
from fleetlens.sources.scratch import materialize, materialize_iteration

NUM_ITERATIONS = 3
# Clip the step size, since Newton's method overshoots when the estimate is far from the optimum.
_MAX_STEP_SIZE = 2


def fit_weights(
    examples: DataFrame, feature_cols: Sequence[str], sweeps: int = NUM_ITERATIONS
) -> DataFrame:
    """Fit the ``weight`` that each ``value`` of each string feature (``trait``) adds to the log odds of ``label``.

    Uses block coordinate descent. Each example has one value per feature, with null as its own category, so a feature's
    weights are independent and all take a Newton step in a single aggregation. Each sweep updates the features in turn.
    """
    weight_cols = {feature: f"{feature}_weight" for feature in feature_cols}
    counts = examples.groupBy(*feature_cols).agg(
        F.count("*").alias("trials"), F.count_if("label").alias("successes")
    )
    state = materialize(
        counts.withColumns(dict.fromkeys(weight_cols.values(), F.lit(0.0)))
    )
    probability = _sigmoid(sum(map(F.col, weight_cols.values())))
    for feature, weight_col in [*weight_cols.items()] * sweeps:
        gradient = F.sum(
            F.col("successes") - F.col("trials") * probability
        ) - PRIOR_STRENGTH * F.max(weight_col)
        hessian = (
            F.sum(F.col("trials") * probability * (1 - probability)) + PRIOR_STRENGTH
        )
        step = F.greatest(
            F.least(gradient / hessian, F.lit(_MAX_STEP_SIZE)), F.lit(-_MAX_STEP_SIZE)
        )
        updated_weights = state.groupBy(feature).agg(
            (F.max(weight_col) + step).alias(weight_col)
        )
        state = materialize_iteration(
            state, skew_join(state.drop(weight_col), updated_weights, [feature])
        )
    entries = [
        F.expr(f"struct('{feature}' trait, {feature} value, {weight_col} weight)")
        for feature, weight_col in weight_cols.items()
    ]
    return state.select(F.inline(F.array(entries))).distinct()


def with_probability(
    weights: DataFrame, df: DataFrame, feature_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add the predicted probability of the positive class as ``output_col``. Unseen feature values get zero weight."""
    scored = df.withColumn(output_col, F.lit(0.0))
    for feature in feature_cols:
        feature_weights = weights.filter(F.col("trait") == feature).selectExpr(
            f"value AS {feature}", "weight"
        )
        scored = skew_join(scored, feature_weights, [feature], "left")
        scored = scored.withColumn(
            output_col, F.col(output_col) + F.zeroifnull("weight")
        ).drop("weight")
    return scored.withColumn(output_col, F.round(_sigmoid(F.col(output_col)), DECIMALS))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
