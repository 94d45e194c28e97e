import math
from collections import defaultdict
from datetime import date
from itertools import combinations

import pytest

from fleetlens.operators import estimates
from fleetlens.plans.insights import installs, modules
from fleetlens.plans.triage.reports import approx_merge_time_quantiles
from fleetlens.policy import USAGE
from tests.support import bag, frame, sql_rows


def by_key(rows):
    return {tuple(key): value for *key, value in rows}


def test_module_estimates_are_within_tolerance_and_zero_for_unused_modules(
    spark, large_dir
):
    exact = by_key(sql_rows(large_dir, "modules_report"))
    assert by_key(
        modules.approx_modules_report(spark, large_dir).collect()
    ) == pytest.approx(exact, rel=0.05, abs=0)


def test_rolling_install_estimates_are_within_tolerance(spark, rough_dir):
    exact = by_key(sql_rows(rough_dir, "rolling_active_installs"))
    assert by_key(
        installs.active_install_sketches(spark, rough_dir).collect()
    ) == pytest.approx(exact, rel=0.05)


def test_high_cardinality_estimate_ignores_duplicates_and_row_order(spark):
    catalog = frame(spark, "known_modules", [(1, "CONNECTION", "lamp", "")])
    usage = spark.range(300_000).selectExpr(
        "id AS user_id", "1L AS module_id", "timestamp_ntz'2024-01-30' AS last_seen"
    )
    baseline = estimates.approx_users_by_module(catalog, usage.coalesce(1), USAGE)
    assert baseline.first().user_estimate == pytest.approx(300_000, rel=0.05)
    assert bag(
        estimates.approx_users_by_module(
            catalog, usage.union(usage).repartition(5), USAGE
        )
    ) == bag(baseline)


def test_daily_sketches_are_bounded_and_merge_without_double_counting(spark):
    checkins = spark.range(400_000).selectExpr(
        "id % 300000 AS user_id",
        "IF(id < 200000, timestamp_ntz'2024-01-01', timestamp_ntz'2024-01-05') AS seen_at",
        "'main-app' AS app_name",
        "string(NULL) AS os_platform",
    )
    day = date(2024, 1, 5)
    sketches = estimates.daily_install_sketches(checkins, USAGE, day, day)
    assert all(len(row.sketch) < 70_000 for row in sketches.collect())
    rolling = dict(
        estimates.rolling_install_estimates(sketches, day, day)
        .select("type", "user_estimate")
        .collect()
    )
    assert rolling == pytest.approx(
        {"1day": 200_000, "7day": 300_000, "30day": 300_000}, rel=0.05
    )


def test_heavy_hitters_are_detected_regardless_of_partition_distribution(spark):
    user_id_expr = "CASE WHEN id < 1000 THEN -1 WHEN id % 99 = 0 THEN -2 WHEN id > 99100 THEN -3 ELSE id END AS user_id"
    checkins = spark.range(0, 100_000, numPartitions=7).selectExpr(user_id_expr)
    assert bag(estimates.heavy_hitters(checkins, min_percent=1)) == bag(
        [(-1, 1000, 100_000), (-2, 1000, 100_000)]
    )


def test_merge_time_quantiles_are_observed_values_within_rank_error(spark, large_dir):
    waits = dict(sql_rows(large_dir, "merge_waits"))
    summaries = approx_merge_time_quantiles(spark, large_dir).collect()
    assert {row.package: row.merges for row in summaries} == {
        package: len(times) for package, times in waits.items()
    }
    for package, merge_count, *quantiles in summaries:
        for q, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = max(math.floor((q - 0.01) * merge_count), 1)
            max_rank = math.ceil((q + 0.01) * merge_count)
            assert value in waits[package][min_rank - 1 : max_rank]


def test_bundles_have_exact_counts_and_include_all_frequent_pairs(spark, rough_dir):
    users = defaultdict(set)
    for user, module in sql_rows(rough_dir, "module_users"):
        users[module].add(user)
    total_users = len(set.union(*users.values()))
    bundles = modules.module_bundles(spark, rough_dir).collect()
    for names, size, user_count, support in bundles:
        exact_count = len(set.intersection(*(users[name] for name in names)))
        assert (size, user_count, support) == (
            len(names),
            exact_count,
            exact_count / total_users,
        ) and support >= 0.01
    frequent = {
        (a, b)
        for a, b in combinations(sorted(users), 2)
        if len(users[a] & users[b]) * 100 >= total_users
    }
    assert {tuple(row.modules) for row in bundles if row.size == 2} == frequent
