"""Logistic regression, shared by the models that estimate a probability."""

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.sources.scratch import materialize

# L2 regularization strength, as an equivalent number of examples. It matters only for rare features.
PRIOR_STRENGTH = 4.0
# Round probabilities, since partial sums are merged in arbitrary order and the low-order bits vary between runs.
DECIMALS = 6


def train(
    examples: DataFrame, vectorizer: Estimator | Transformer, blank: Column
) -> PipelineModel:
    """Fit a model of the boolean ``label`` on all other columns, which ``vectorizer`` turns into ``features``.

    ``blank`` is the neutral value of a feature column. Duplicate examples are aggregated into one weighted row before
    the optimiser runs.
    """
    feature_cols = [name for name in examples.columns if name != "label"]
    # One neutral example per class keeps the estimate finite when the training data has a single class or is empty.
    labels = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        "id = 1 AS label"
    )
    neutral_examples = labels.withColumns(dict.fromkeys(feature_cols, blank))
    grouped = examples.unionByName(neutral_examples).groupBy(examples.columns).count()
    weighted = materialize(grouped.withColumn("label", F.col("label").cast("double")))
    total_weight = weighted.agg(F.sum("count")).first()[0]
    regression = LogisticRegression(
        weightCol="count",
        regParam=PRIOR_STRENGTH / total_weight,
        standardization=False,
        maxIter=40,
        tol=1e-5,
    )
    return Pipeline(stages=[vectorizer, regression]).fit(weighted)


def with_probability(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Add the predicted probability of the positive class as ``output_col``."""
    return model.transform(df).select(
        *df.columns,
        F.round(vector_to_array("probability")[1], DECIMALS).alias(output_col)
    )
