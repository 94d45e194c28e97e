"""Toxicity scoring with subword embeddings, which generalise to misspellings of insults seen in training."""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.batches import map_slices
from fleetlens.llm.documents import null_to_empty
from fleetlens.llm.sampling import SampleBounds, collect_labelled_sample
from fleetlens.llm.subwords import (
    SubwordClassifier,
    SubwordHasher,
    TrainingConfig,
    fit_classifier,
    softmax,
)

SUBWORDS = SubwordHasher(sizes=(3, 4, 5, 6), bits=20)
TRAINING_CONFIG = TrainingConfig(emphasis=4, biased=True)


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, bounds: SampleBounds = SampleBounds()
) -> SubwordClassifier:
    """Train a classifier for the ``toxic`` column (0 or 1) of ``labels`` on a sample of ``docs`` limited by ``bounds``.

    The empty string is always included as a negative example, so every text scores near 0 if there are no labels. A
    ``doc_id`` with conflicting labels is used as an example of both classes.
    """
    valid_labels = labels.filter(F.col("toxic").isin(0, 1)).select(
        "doc_id", F.col("toxic").cast("int").alias("label")
    )
    return fit_classifier(
        [("", 0), *collect_labelled_sample(docs, valid_labels, bounds)],
        [0, 1],
        SUBWORDS,
        TRAINING_CONFIG,
    )


def score_toxicity(
    docs: DataFrame, model: SubwordClassifier, threshold: float = 0.5
) -> DataFrame:
    """Add a toxicity ``score`` in [0, 1] and a ``predicted`` label (1 if ``score >= threshold``, else 0) to ``docs``.

    The score depends only on the text. Texts that are null or have no words score 0.
    """
    scored = docs.withColumn(
        "score",
        map_slices(partial(_toxic_probability, model=model), "DOUBLE", null_to_empty()),
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _toxic_probability(texts: pa.Array, model: SubwordClassifier) -> pa.Array:
    logits, ngram_counts = model.logits(texts.to_pylist())
    return pa.array(softmax(logits)[:, 1] * (ngram_counts > 0))
