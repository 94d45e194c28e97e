import math
import re
import unicodedata
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlens.llm.documents import WHITESPACE, in_fold
from fleetlens.llm.quality_classifier import (
    FourierFeatures,
    KernelRidge,
    fit_quality_model,
    isotonic_fit,
    score_quality,
)
from fleetlens.llm.queries import quality_scores, read_input
from fleetlens.llm.text_statistics import SENTENCE_ENDS, with_statistics
from fleetlens.sources.scratch import materialize
from tests.llm.support import (
    assert_ignores_conflicting_columns,
    documents,
    edge_case_rows,
    prose,
)
from tests.support import bag


def reference_statistics(text):
    words = re.findall(r"\S+", text, re.ASCII)
    lines = [
        line.strip(WHITESPACE) for line in text.split("\n") if line.strip(WHITESPACE)
    ]
    categories = " ".join(map(unicodedata.category, text))

    def duplicate_ratio(items):
        return (len(items) - len(set(items))) / max(len(items), 1)

    sizes = [
        len(words),
        len(text) / max(len(words), 1),
        len(words) / max(len(lines), 1),
    ]
    category_patterns = ["L[ut]", "L[lmo]|M", "N", "P", "S", "[ZC]"]
    ratios = [
        len(re.findall(pattern, categories)) / max(len(text), 1)
        for pattern in category_patterns
    ]
    ratios += [
        duplicate_ratio(words),
        duplicate_ratio(list(pairwise(words))),
        duplicate_ratio(lines),
    ]
    ratios += [
        sum(line[-1] not in SENTENCE_ENDS for line in lines) / max(len(lines), 1)
    ]
    return [*map(math.log1p, sizes), *map(math.sqrt, ratios)]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id BIGINT, quality INT")


@pytest.fixture(scope="module")
def samples(spark, small_dir):
    return materialize(
        with_statistics(read_input(spark, small_dir, "documents")).repartition(5)
    )


@pytest.fixture(scope="module")
def model(spark, small_dir, samples):
    return fit_quality_model(samples, read_input(spark, small_dir, "labels"))


def test_edge_case_statistics_match_reference(spark):
    rows = with_statistics(documents(spark, edge_case_rows())).collect()
    assert len(rows) == len(edge_case_rows())
    for row in rows:
        assert row.statistics == pytest.approx(
            reference_statistics(row.text or ""), abs=1e-5
        )


def test_fourier_features_approximate_gaussian_kernel():
    scales = np.array([1.0, 10.0, 0.1])
    vectors = np.random.default_rng(1).standard_normal((30, 3)) * scales
    features = FourierFeatures.draw(scales, KernelRidge(features=20_000, bandwidth=2))(
        pa.array(vectors.tolist())
    )[:, :-1]
    distances = np.linalg.norm((vectors[:, None] - vectors) / scales / 2, axis=2)
    assert np.abs(features @ features.T - np.exp(-(distances**2) / 2)).max() < 0.04


def test_distributed_fit_matches_local_ridge_solution(spark, small_dir, samples, model):
    examples = samples.join(read_input(spark, small_dir, "labels"), "doc_id").toArrow()
    design = model.features(examples["statistics"].combine_chunks())
    penalties = math.sqrt(KernelRidge().penalty) * np.eye(design.shape[1])
    targets = np.concatenate(
        [2 * examples["quality"].to_numpy() - 1, np.zeros(len(penalties))]
    )
    assert model.weights == pytest.approx(
        np.linalg.lstsq(np.vstack([design, penalties]), targets)[0], abs=1e-6
    )


@given(
    st.lists(
        st.tuples(st.integers(0, 4), st.integers(0, 4)).filter(any),
        min_size=1,
        max_size=9,
    )
)
def test_isotonic_fit_matches_min_max_formula(outcomes):
    successes, trials = np.array(
        [(positives, positives + negatives) for positives, negatives in outcomes]
    ).T
    indexes = range(len(outcomes))
    spans = {
        (low, high): slice(low, high + 1) for low in indexes for high in indexes[low:]
    }
    rates = {
        bounds: successes[span].sum() / trials[span].sum()
        for bounds, span in spans.items()
    }
    expected = {
        max(min(rates[low, high] for high in indexes[i:]) for low in indexes[: i + 1])
        for i in indexes
    }
    knots, probabilities = isotonic_fit(np.array(indexes), successes, trials)
    assert probabilities.tolist() == sorted(expected) and (np.diff(knots) > 0).all()


def test_held_out_predictions_are_accurate_and_calibrated(spark, large_dir):
    scored_df = (
        quality_scores(spark, large_dir)
        .join(read_input(spark, large_dir, "labels"), "doc_id")
        .filter("held_out")
    )
    means_by_label = {
        row[0]: row[1:]
        for row in scored_df.groupBy("quality").avg("predicted", "score").collect()
    }
    assert means_by_label[1][0] >= 0.99 and means_by_label[0][0] <= 0.05
    assert abs(scored_df.selectExpr("avg(score - quality)").first()[0]) < 0.02


def test_held_out_labels_and_extra_columns_do_not_leak_into_scores(
    spark, tiny_dir, tmp_path
):
    flipped = F.when(in_fold(5, 0), 1 - F.col("quality")).otherwise(F.col("quality"))
    read_input(spark, tiny_dir, "labels").withColumn("quality", flipped).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read_input(spark, tiny_dir, "documents").select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert bag(quality_scores(spark, str(tmp_path))) == bag(
        quality_scores(spark, tiny_dir)
    )


def test_handles_edge_case_rows_and_labels(spark):
    stats_df = materialize(with_statistics(documents(spark, edge_case_rows())))
    base_labels = [(15, 1), (11, 0), (12, 0), (12, 1)]
    edge_case_labels = [(15, 1), (None, 0), (7, None), (8, 5), (404, 1)]
    base_model, edge_case_model = (
        fit_quality_model(stats_df, make_labels_df(spark, rows))
        for rows in (base_labels, base_labels + edge_case_labels)
    )
    assert base_model.weights == pytest.approx(edge_case_model.weights)
    rows = score_quality(stats_df, edge_case_model).collect()
    assert bag(row[:2] for row in rows) == bag(edge_case_rows())
    assert all(
        0 < row.score <= 1 if (row.text or "").strip(WHITESPACE) else row.score == 0
        for row in rows
    )


def test_untrained_model_scores_half_and_threshold_is_inclusive(spark):
    stats_df = with_statistics(documents(spark, [(1, prose(1))]))
    untrained_model = fit_quality_model(stats_df, make_labels_df(spark, []))
    assert score_quality(stats_df, untrained_model, threshold=0.5).first()[-2:] == (
        0.5,
        1,
    )


def test_ignores_conflicting_columns(spark, model):
    docs_df = documents(spark, [(1, prose(1)), (2, None)])
    assert_ignores_conflicting_columns(
        lambda df: score_quality(with_statistics(df), model), docs_df
    )
