"""Test the skew-resistant operators against pure Python, with thresholds low enough to trigger skew handling."""

import random
from collections import Counter
from itertools import combinations, groupby

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import sequences
from fleetlens.operators.baskets import find_frequent_itemsets, count_shared_users
from fleetlens.operators.rows import (
    block_join,
    get_latest_rows,
    with_global_row_number,
    with_row_number_by_key,
    skew_join,
)
from fleetlens.operators.sequences import runs
from fleetlens.sources.scratch import materialize
from tests.support import bag


@pytest.fixture
def uncoalesced(spark):
    """Return a session with partition coalescing and auto-broadcast joins disabled, to mimic large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_get_latest_rows_filters_after_deduplication(spark):
    states = [(1, 1, True), (1, 2, False), (2, 1, None), (2, 2, True), (2, 2, True)]
    df = spark.createDataFrame(states, "k int, t int, ok boolean")
    assert bag(get_latest_rows(df, ["k"], ["t"], where=F.col("ok"))) == bag(
        [(2, 2, True)]
    )


def test_global_row_number_is_consecutive_across_partitions(uncoalesced):
    df = uncoalesced.range(500).withColumn("tie", F.col("id") % 3)
    expected_ids = sorted(range(500), key=lambda n: (-(n % 3), n))
    result_df = with_global_row_number(df, [F.desc("tie"), "id"], "position").select(
        "position", "id"
    )
    assert bag(result_df) == bag(enumerate(expected_ids, start=1))


@pytest.mark.parametrize("max_window_rows", [0, 20, 10_000])
def test_row_number_by_key_matches_window_semantics(uncoalesced, max_window_rows):
    values_by_key = {
        "long": [i // 3 for i in range(300)],
        "equal": [7] * 90,
        None: list(range(40)),
        "short": [1, 1, 2],
    }
    rows = [
        (key, value)
        for key, values in values_by_key.items()
        for value in reversed(values)
    ]
    df = uncoalesced.createDataFrame(rows, "key string, value int")
    expected = [
        (key, value, i)
        for key, values in values_by_key.items()
        for i, value in enumerate(values, start=1)
    ]
    assert bag(
        with_row_number_by_key(df, "key", ["value"], "position", max_window_rows)
    ) == bag(expected)


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(uncoalesced):
    uncoalesced.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    uncoalesced.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    uncoalesced.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    facts_df = uncoalesced.range(0, 50_000, numPartitions=8).selectExpr(
        "IF(id % 10 > 0, 0, id) key", "hash(id) value"
    )
    joined_df = (
        skew_join(facts_df, facts_df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.max("value"), F.max("count"))
    )
    assert len(joined_df.collect()) == 5000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_block_join_distributes_many_to_many_hot_key_across_tasks(uncoalesced):
    left_df = uncoalesced.range(900).selectExpr("IF(id < 300, 0, id) AS key", "id AS a")
    right_df = uncoalesced.range(600).selectExpr(
        "IF(id < 200, 0, id) AS key", "id AS b"
    )
    joined = (
        block_join(left_df, right_df, ["key"], block_rows=16)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert bag(row[:3] for row in joined) == bag(left_df.join(right_df, "key"))
    assert max(Counter(row.task for row in joined).values()) < len(joined) / 4


@pytest.mark.parametrize("max_unsliced", [0, 30, 10_000])
def test_runs_are_independent_of_slicing_threshold(uncoalesced, max_unsliced):
    rng = random.Random(1)
    states = {
        "steady": ["a"] * 300,
        "restless": rng.choices(["a", "b", None], k=300),
        "single": [None],
    }
    states["slow"] = [
        state for state in rng.choices("abc", k=8) for _ in range(rng.randint(1, 90))
    ]
    states["short"] = list("aabba")
    rows = [
        (key, step // 50, step, state)
        for key, values in states.items()
        for step, state in enumerate(values)
    ]
    rows += rng.sample(rows, 50) + [rows[400]] * 500
    rng.shuffle(rows)
    expected = []
    for key, values in states.items():
        groups = [
            list(group)
            for _, group in groupby(enumerate(values), key=lambda entry: entry[1])
        ]
        run_starts = [(None, None), *(group[0] for group in groups), (None, None)]
        for seq, group in enumerate(groups, start=1):
            expected.append(
                (
                    key,
                    seq,
                    *run_starts[seq],
                    len(group),
                    run_starts[seq - 1][1],
                    *run_starts[seq + 1],
                )
            )

    events_df = uncoalesced.createDataFrame(
        rows, "key string, time int, step int, state string"
    )
    runs_df = runs(events_df, "key", ["time", "step"], ["state"], max_unsliced)
    result_df = runs_df.select(
        "key",
        "seq",
        "step",
        "state",
        "length",
        "before.state",
        "after.step",
        "after.state",
    )
    assert bag(result_df) == bag(expected)


@pytest.mark.parametrize("key", ["id % 500", "IF(id % 2 = 0, NULL, id % 500)"])
def test_runs_bounds_partition_size_as_input_grows(spark, monkeypatch, key):
    monkeypatch.setattr(sequences, "ROWS_PER_TASK", 250)
    events_df = spark.range(4000).selectExpr(
        f"{key} AS key", "id AS time", "id AS state"
    )
    rows = (
        runs(events_df, "key", ["time"], ["state"], max_unsliced=100)
        .select(F.spark_partition_id(), "seq")
        .collect()
    )
    assert (
        len(rows) == 4000
        and max(Counter(partition_id for partition_id, _ in rows).values()) < 3 * 250
    )


def random_baskets(large: int) -> dict[int, list[str]]:
    rng = random.Random(large)
    catalog = [f"m{number}" for number in range(40)] + ["Z", "é", "😀", "\uffee"]
    baskets = {
        user: sorted(rng.sample(catalog[-12:], rng.randint(1, 5))) for user in range(60)
    }
    return baskets | {
        100 + i: sorted(rng.sample(catalog, rng.choice([25, 25, 40])))
        for i in range(large)
    }


def make_module_usage_df(spark, baskets):
    rows = [(user, module) for user, basket in baskets.items() for module in basket]
    return materialize(spark.createDataFrame(rows, "user_id long, module string"))


@pytest.mark.parametrize(("large", "min_users"), [(0, 5), (2, 5), (9, 5), (3, 1)])
def test_shared_user_counts_are_exact_with_any_number_of_large_baskets(
    spark, large, min_users
):
    baskets = random_baskets(large)
    pair_counts = Counter(
        pair for basket in baskets.values() for pair in combinations(basket, 2)
    )
    expected = [
        (*pair, user_count)
        for pair, user_count in pair_counts.items()
        if user_count >= min_users
    ]
    assert bag(
        count_shared_users(
            make_module_usage_df(spark, baskets), min_users, block_size=6
        )
    ) == bag(expected)


def test_shared_user_counts_avoid_pair_explosion_for_few_full_catalog_baskets(spark):
    catalog = [f"m{number:05d}" for number in range(30_000)]
    baskets = {user: catalog for user in range(4)} | {
        10 + n: catalog[2 * n : 2 * n + 2] for n in range(15_000)
    }
    counts_df = count_shared_users(make_module_usage_df(spark, baskets), min_users=5)
    assert bag(counts_df) == bag((*catalog[n : n + 2], 5) for n in range(0, 30_000, 2))


def test_frequent_itemsets_match_level_wise_search(spark):
    baskets = random_baskets(large=2)
    basket_sets, expected = [set(basket) for basket in baskets.values()], []
    modules = sorted(set.union(*basket_sets))
    level = [(module,) for module in modules]
    while level:
        candidates = [
            (*itemset, module)
            for itemset in level
            for module in modules
            if module > itemset[-1]
        ]
        supports = [
            (itemset, sum(basket.issuperset(itemset) for basket in basket_sets))
            for itemset in candidates
        ]
        expected += [entry for entry in supports if entry[1] >= 5]
        level = [itemset for itemset, support in supports if support >= 5]
    assert any(len(itemset) > 2 for itemset, _ in expected)
    assert bag(
        find_frequent_itemsets(make_module_usage_df(spark, baskets), min_users=5)
    ) == bag(expected)


def test_frequent_itemsets_do_not_truncate_large_basket(spark):
    catalog = [f"m{number:03d}" for number in range(900)]
    triples = [catalog[n : n + 3] for n in range(0, 900, 3)]
    baskets = dict(enumerate([catalog, *triples]))
    expected = [
        (itemset, 2)
        for triple in triples
        for size in (2, 3)
        for itemset in combinations(triple, size)
    ]
    assert bag(
        find_frequent_itemsets(make_module_usage_df(spark, baskets), min_users=2)
    ) == bag(expected)
