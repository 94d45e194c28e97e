from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from fleetlens.models import churn, forecast, merges, recommendations, segments
from fleetlens.models.classifier import PRIOR_STRENGTH
from fleetlens.models.clustering import UNIT, cluster
from fleetlens.models.traits import fit_weights
from fleetlens.sources.parquet import ParquetSource
from fleetlens.sources.tables import read_table
from tests.support import (
    at,
    bag,
    checkin,
    frame,
    pull_request,
    read_records,
    sql_rows,
    write_tables,
)


def area_under_curve(rows) -> float:
    """Compute ROC AUC from (key, label, score) rows."""
    positives, negatives = (
        np.array([score for _, label, score in rows if label is cls])
        for cls in (True, False)
    )
    assert min(len(positives), len(negatives)) >= 100
    return float((np.sign(positives[:, None] - negatives).mean() + 1) / 2)


@pytest.fixture
def few_rows_collected(spark, monkeypatch):
    df_class = type(spark.range(0))
    original_collect = df_class.collect

    def guarded_collect(df):
        assert len(rows := original_collect(df)) <= 10
        return rows

    monkeypatch.setattr(df_class, "collect", guarded_collect)


def test_churn_model_meets_auc_threshold_on_holdout_period(spark, large_dir):
    assert (
        area_under_curve(churn.install_churn_model(spark, large_dir).collect()) >= 0.70
    )


def test_churn_scores_do_not_leak_future_data_and_match_reloaded_model(
    spark, rough_dir, tmp_path
):
    scored = churn.install_churn_model(spark, rough_dir, str(tmp_path / "model"))
    history = [
        row
        for row in read_records(rough_dir, "checkins")
        if row["seen_at"] and row["seen_at"] < at("2024-01-22")
    ]
    scored_at_cutoff = churn.install_churn_model(
        spark, write_tables(tmp_path / "earlier", checkins=history)
    )
    assert bag(scored_at_cutoff.drop("churned")) == bag(scored.drop("churned"))

    model = PipelineModel.load(str(tmp_path / "model"))
    checkins = ParquetSource(spark, rough_dir)["checkins"]
    assert bag(churn.score(model, checkins, churn.SCORING_DAY)) == bag(scored)


def test_churn_uses_full_14_day_windows_and_handles_empty_training_set(spark, tmp_path):
    times = {
        1: ["2024-01-08", "2024-02-05"],
        2: ["2024-01-21 23:59:59", "2024-02-04 23:59:59"],
        3: ["2024-01-22"],
    }
    events = [(user, time) for user, user_times in times.items() for time in user_times]
    data_dir = write_tables(
        tmp_path, checkins=[checkin(i, *event) for i, event in enumerate(events)]
    )
    assert bag(churn.install_churn_model(spark, data_dir)) == bag(
        [(1, True, 0.5), (2, False, 0.5)]
    )


def test_merge_model_generalizes_to_holdout_bumps(spark, rough_dir, tmp_path):
    scored = merges.bump_merge_likelihood(
        spark, rough_dir, str(tmp_path / "model")
    ).collect()
    assert all(0 <= row.merge_probability <= 1 for row in scored)
    assert area_under_curve(scored) >= 0.62

    unseen = [
        pull_request(1, "Bump new from 1.0.0 to 1.0.1"),
        pull_request(2, "Bump new from 1.0.0 to 2.0.0"),
    ]
    model = read_table(spark, str(tmp_path / "model"))
    patch, major = (
        merges.score(model, frame(spark, "pull_requests", unseen))
        .orderBy("id")
        .collect()
    )
    assert patch.merged is None and patch.merge_probability > major.merge_probability


def test_merge_scores_do_not_leak_future_outcomes(spark, rough_dir, tmp_path):
    open_state = {"closed_at": None, "merged_at": None, "state": "open"}
    records = read_records(rough_dir, "pull_requests")
    masked = [
        (
            row
            if row["closed_at"] and row["closed_at"] < at("2023-12-01")
            else row | open_state
        )
        for row in records
    ]
    scored_at_cutoff = merges.bump_merge_likelihood(
        spark, write_tables(tmp_path, pull_requests=masked)
    )
    assert bag(scored_at_cutoff.drop("merged")) == bag(
        merges.bump_merge_likelihood(spark, rough_dir).drop("merged")
    )


@pytest.mark.parametrize("tables", ["rough_dir", "large_dir"])
def test_segments_meet_explained_variance_threshold(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    users, modules = zip(*sql_rows(data_dir, "module_users"), strict=True)
    vectors = pd.crosstab(np.array(users), np.array(modules))
    result = (
        segments.install_segments(spark, data_dir)
        .toDF("user", "size", "segment", "far")
        .toPandas()
    )
    result = result.set_index("user").sort_index()

    assert sorted(set(result["segment"])) == list(range(6))
    assert result["size"].to_dict() == vectors.sum(axis=1).to_dict()
    distances = (
        (vectors - vectors.groupby(result["segment"]).transform("mean")) ** 2
    ).sum(axis=1)
    assert result["far"].to_numpy() == pytest.approx(distances.to_numpy())
    assert distances.sum() <= 0.92 * ((vectors - vectors.mean()) ** 2).to_numpy().sum()


def test_large_catalog_is_clustered_without_collecting_to_driver(
    spark, tmp_path, few_rows_collected
):
    user_modules = {
        user: [9 * group + i for group in (user % 6, user + 6) for i in range(9)]
        for user in range(2000)
    }
    catalog = [
        (module_id, "CONNECTION", f"module-{module_id}", "")
        for module_id in range(18_054)
    ]
    usage = [
        (user, module_id, at("2024-01-30"))
        for user, ids in user_modules.items()
        for module_id in ids
    ]
    data_dir = write_tables(tmp_path, known_modules=catalog, module_usage=usage)

    baseline_sse = sum(
        count * (1 - count / len(user_modules))
        for count in Counter(row[1] for row in usage).values()
    )
    result = segments.install_segments(spark, data_dir)
    assert result.selectExpr("sum(distance)").first()[0] <= 0.92 * baseline_sse
    assert result.selectExpr("segment", "user_id % 6").distinct().count() == 6


def test_clustering_assigns_each_user_to_nearest_centroid(spark):
    rng = np.random.default_rng(0)
    usage_probs = np.where(rng.random((3, 12)) < 0.4, 0.85, 0.1)
    vectors = rng.random((90, 12)) < usage_probs.repeat(30, axis=0)
    vectors = vectors[vectors.any(axis=1)]
    rows = [
        (user, f"module-{module}", UNIT)
        for user, module in np.argwhere(vectors).tolist()
    ]
    clustered = cluster(
        spark.createDataFrame(rows, ["user_id", "module", "value"]), 3, passes=6
    )
    assignments = np.array([segment for _, segment in sorted(clustered.collect())])
    centroids = np.array(
        [vectors[assignments == segment].mean(axis=0) for segment in range(3)]
    )
    assert (
        ((vectors[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == assignments
    ).all()


def test_merge_model_fits_one_weight_per_repository(spark, few_rows_collected):
    template = frame(
        spark, "pull_requests", [pull_request(1, closed_at=at("2023-01-01"))]
    ).drop("repository_url")
    bumps = template.selectExpr(
        "*", "explode(CAST(sequence(1, 40000) AS ARRAY<STRING>)) AS repository_url"
    )
    assert (
        merges.train(bumps, merges.SCORING_DAY)
        .where("trait = 'repository_url' AND weight < 0")
        .count()
        == 40_000
    )


def test_feature_weights_approximate_dense_logistic_regression(spark):
    rng = np.random.default_rng(0)
    colours, sizes = rng.integers(3, size=(2, 60))
    labels = rng.random(60) < 1 / (1 + np.exp(colours - sizes))
    features = np.hstack([np.eye(3)[colours], np.eye(3)[sizes]])
    weights = np.zeros(6)
    for _ in range(2000):
        weights += 0.05 * (
            features.T @ (labels - 1 / (1 + np.exp(-features @ weights)))
            - PRIOR_STRENGTH * weights
        )
    rows = zip(map(str, colours), map(str, sizes), labels.tolist(), strict=True)
    fitted = fit_weights(
        spark.createDataFrame(rows, ["colour", "size", "label"]),
        ["colour", "size"],
        sweeps=5,
    )
    assert [weight for *_, weight in sorted(fitted.collect())] == pytest.approx(
        weights, abs=0.005
    )


def test_identical_users_share_a_segment_in_small_dataset(spark, tmp_path):
    usage = [(user, 1, at("2024-01-30")) for user in range(3)]
    data_dir = write_tables(
        tmp_path, known_modules=[(1, "CONNECTION", "lamp", "")], module_usage=usage
    )
    assert bag(segments.install_segments(spark, data_dir)) == bag(
        (user, 1, 0, 0.0) for user in range(3)
    )


def test_recommendations_outperform_popularity_baseline(spark, large_dir):
    train = defaultdict(set)
    holdout = defaultdict(set)
    for user, day, module in sql_rows(large_dir, "reported_modules"):
        (train if day < recommendations.SCORING_DAY else holdout)[user].add(module)
    popularity = Counter(
        module for user_modules in train.values() for module in user_modules
    )
    popular = sorted(popularity, key=lambda module: (-popularity[module], module))
    recommended = defaultdict(list)
    for row in sorted(
        recommendations.module_recommendations(spark, large_dir).collect()
    ):
        recommended[row.user_id].append(row)

    assert recommended.keys() == train.keys()
    hits = baseline_hits = 0
    for user, rows in recommended.items():
        _, ranks, modules, scores = zip(*rows, strict=True)
        assert ranks == (1, 2, 3, 4, 5) and list(scores) == sorted(scores, reverse=True)
        assert (
            len({module for module in modules if module in popularity} - train[user])
            == 5
        )
        hits += len(holdout[user].intersection(modules))
        eligible = [
            module
            for module in popular[: len(train[user]) + 5]
            if module not in train[user]
        ]
        baseline_hits += len(holdout[user].intersection(eligible[:5]))
    assert hits > baseline_hits >= 50


def test_recommendations_do_not_leak_future_checkins(spark, rough_dir, tmp_path):
    history = [
        row
        for row in read_records(rough_dir, "checkins")
        if row["seen_at"] and row["seen_at"] < at("2024-01-08")
    ]
    scored_at_cutoff = recommendations.module_recommendations(
        spark, write_tables(tmp_path, checkins=history[::-1])
    )
    assert bag(scored_at_cutoff) == bag(
        recommendations.module_recommendations(spark, rough_dir)
    )


def test_small_catalog_yields_fewer_recommendations(spark, tmp_path):
    user_modules = {1: "abc", 2: "a", 3: "ab"}
    checkins = [
        checkin(
            user,
            user,
            "2024-01-01",
            modules=[None, *(("CONNECTION", name, None) for name in names)],
        )
        for user, names in user_modules.items()
    ]
    recommended = recommendations.module_recommendations(
        spark, write_tables(tmp_path, checkins=checkins)
    )
    assert bag(recommended.drop("score")) == bag(
        [(2, 1, "b"), (2, 2, "c"), (3, 1, "c")]
    )


def test_forecast_outperforms_last_value_baseline(spark, rough_dir):
    history = sorted(
        row for row in sql_rows(rough_dir, "history_compaction") if row[1] == "1day"
    )
    actuals = {(module, day): count for day, _, module, _, count, *_ in history}
    last_values = {
        module: count
        for (module, day), count in actuals.items()
        if day < forecast.FIRST_FORECAST_DAY
    }
    rows = forecast.module_usage_forecast(spark, rough_dir).collect()
    forecast_keys = [
        (module, date(2024, 1, day)) for module in last_values for day in range(23, 30)
    ]
    assert bag(row[:3] for row in rows) == bag(
        (*key, actuals.get(key)) for key in forecast_keys
    )
    observed = [row for row in rows if row.actual is not None]
    baseline_error = sum(abs(row.actual - last_values[row.module]) for row in observed)
    assert (
        sum(abs(row.actual - row.forecast) for row in observed) <= 0.9 * baseline_error
    )


def test_forecast_ignores_outliers_and_holdout_data(spark, tmp_path):
    counts = {day: 1000 if day in (20, 23) else 10 for day in range(1, 25)}
    history = [
        (day, "1day", "lamp", count, at(f"2024-01-{day:02d}"))
        for day, count in counts.items()
    ]
    predicted = forecast.module_usage_forecast(
        spark, write_tables(tmp_path, module_history=history)
    )
    assert [row.forecast for row in predicted.collect()] == [10.0] * 7
