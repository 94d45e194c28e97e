"""Quality classifier: kernel ridge regression on text statistics, with isotonic probability calibration.

Random Fourier features approximate a Gaussian kernel, so the normal equations have a fixed size and can be summed
across partitions. Training uses all labelled documents without collecting any of them to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.batches import to_list_array, map_slices
from fleetlens.llm.text_statistics import STATISTICS
from fleetlens.operators.rows import skew_join
from fleetlens.sources.scratch import materialize, release_materialized

# Floor the standard deviation so that tiny changes in a near-constant statistic do not scale to large distances.
_MIN_STD_DEV = 0.05
# Ridge targets are -1 and 1. Calibration clips scores to [-_REACH, _REACH] and uses _STEPS bins per unit.
_REACH, _STEPS = 2, 1000
# Round scores because partial sums are added in nondeterministic order, which changes the low bits between runs.
_DECIMALS = 6


@dataclass(frozen=True)
class KernelRidge:
    """Hyperparameters: number of random ``features``, kernel ``bandwidth`` in standard deviations, and L2 ``penalty``.

    Calibration is fitted on out-of-fold scores from cross-validation with ``folds`` folds.
    """

    features: int = 256
    bandwidth: float = 4.0
    penalty: float = 0.1
    folds: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.features, self.bandwidth, self.penalty) <= 0 or self.folds < 2:
            raise ValueError(
                "features, bandwidth and penalty must be positive, and there must be two folds at least"
            )


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features whose inner product approximates a Gaussian kernel on statistics vectors."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, std_devs: np.ndarray, config: KernelRidge) -> "FourierFeatures":
        """Sample features for the kernel ``exp(-d**2 / 2)``, with distance ``d`` in units of std dev * bandwidth."""
        rng = np.random.default_rng(config.seed)
        frequencies = (
            rng.standard_normal((len(std_devs), config.features)) / config.bandwidth
        )
        return cls(
            frequencies / std_devs[:, None], rng.uniform(0, 2 * np.pi, config.features)
        )

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        """Return the feature matrix: one row per vector, with a trailing column of ones for the intercept."""
        vectors = (
            statistics.flatten()
            .to_numpy()
            .reshape(len(statistics), len(self.frequencies))
        )
        features = np.cos(vectors @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` for ``features``, and a monotonic map from scores (``knots``) to probabilities (``chances``)."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    chances: np.ndarray


def fit_quality_model(
    stats_df: DataFrame, labels: DataFrame, config: KernelRidge = KernelRidge()
) -> QualityModel:
    """Fit a model of the binary ``quality`` label on the output of ``with_statistics``, which is scanned twice.

    Rows are deduplicated, and an id with both labels counts once for each. Null ids and non-binary labels are ignored.
    If there are no labels, every text with at least one word scores 0.5.
    """
    std_devs = stats_df.agg(
        *(F.stddev_pop(F.col("statistics")[i]) for i in range(len(STATISTICS)))
    ).first()
    features = FourierFeatures.draw(
        np.array([max(std_dev or 0, _MIN_STD_DEV) for std_dev in std_devs]), config
    )
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").selectExpr(
        "doc_id", "quality = 1 AS good"
    )
    labelled = skew_join(
        stats_df.select("doc_id", "statistics"), valid_labels.distinct(), ["doc_id"]
    ).distinct()
    # Assign duplicate texts to the same fold to prevent leakage between folds.
    fold = F.pmod(F.hash("statistics"), config.folds).alias("fold")
    examples = materialize(labelled.select("statistics", "good", fold))

    fold_equations = normal_equations(examples, features, config.folds)
    total = fold_equations.sum(axis=0)
    out_of_fold_weights = np.array(
        [_solve_ridge(total - held_out, config.penalty) for held_out in fold_equations]
    )
    knots, probabilities = _fit_calibration(examples, features, out_of_fold_weights)
    release_materialized(examples)
    return QualityModel(
        features, _solve_ridge(total, config.penalty), knots, probabilities
    )


def score_quality(
    stats_df: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Add a ``score`` in [0, 1] and a ``predicted`` label to the output of ``with_statistics``.

    ``predicted`` is 1 if the score is at least ``threshold``, otherwise 0. Null texts and texts with no words score 0.
    """
    score = map_slices(
        partial(_predict_probabilities, model=model), "DOUBLE", F.col("statistics")
    )
    return stats_df.withColumn("score", score).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def normal_equations(
    examples: DataFrame, features: FourierFeatures, n_folds: int
) -> np.ndarray:
    """Compute ``[X.T @ X | X.T @ y]`` per ``fold``, for features ``X`` and targets ``y`` (1 if ``good``, else -1)."""
    dim = len(features.phases) + 1
    schema = "row INT, sums ARRAY<DOUBLE>"

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_folds, dim, dim + 1))
        for batch in batches:
            targets = np.where(batch["good"].to_numpy(zero_copy_only=False), 1, -1)
            augmented = np.column_stack([features(batch["statistics"]), targets])
            for fold in range(n_folds):
                rows = augmented[batch["fold"].to_numpy() == fold]
                sums[fold] += rows[:, :-1].T @ rows
        if sums.any():
            by_row = to_list_array(
                sums.swapaxes(0, 1).ravel(), np.arange(dim + 1) * n_folds * (dim + 1)
            )
            yield pa.record_batch(
                {"row": np.arange(dim, dtype=np.int32), "sums": by_row}
            )

    def merge(partials: pa.Table) -> pa.Table:
        sums = (
            partials["sums"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(partials), -1)
            .sum(axis=0)
        )
        return pa.table({"row": partials["row"][:1], "sums": [sums]})

    equations = np.zeros((n_folds, dim, dim + 1))
    for row, sums in (
        examples.mapInArrow(sum_partition, schema)
        .groupBy("row")
        .applyInArrow(merge, schema)
        .collect()
    ):
        equations[:, row] = np.reshape(sums, (n_folds, -1))
    return equations


def isotonic_fit(
    scores: np.ndarray, successes: np.ndarray, trials: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) on ascending ``scores``; return each pool's mean score and success rate."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([scores * trials, successes, trials]):
        while pools and pools[-1][1] * pool[2] >= pool[1] * pools[-1][2]:
            pool = pool + pools.pop()
        pools.append(pool)
    score_sums, successes, trials = np.transpose(pools)
    return score_sums / trials, successes / trials


def _solve_ridge(equations: np.ndarray, penalty: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + penalty * np.eye(len(equations)), equations[:, -1]
    )


def _fit_calibration(
    examples: DataFrame, features: FourierFeatures, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic calibration curve, scoring each example with the ``weights`` for its fold."""

    def bin_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.vecdot(
                features(batch["statistics"]), weights[batch["fold"].to_numpy()]
            )
            yield pa.record_batch(
                {
                    "step": np.rint(scores.clip(-_REACH, _REACH) * _STEPS),
                    "good": batch["good"],
                }
            )

    binned = examples.mapInArrow(bin_scores, "step DOUBLE, good BOOLEAN")
    bin_counts = binned.groupBy("step").agg(F.count_if("good"), F.count("*"))
    # Add a negative example below all scores and a positive one above, so a curve exists with one class or no labels.
    bound = _REACH * _STEPS + 1
    scores, successes, trials = np.transpose(
        [(-bound, 0, 1), *sorted(bin_counts.collect()), (bound, 1, 1)]
    )
    return isotonic_fit(scores / _STEPS, successes, trials)


def _predict_probabilities(statistics: pa.Array, model: QualityModel) -> pa.Array:
    has_words = (
        statistics.flatten().to_numpy()[STATISTICS.index("words") :: len(STATISTICS)]
        > 0
    )
    probabilities = np.interp(
        model.features(statistics) @ model.weights, model.knots, model.chances
    )
    return pa.array(probabilities.round(_DECIMALS) * has_words)
