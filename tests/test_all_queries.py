"""Tests that apply to every runnable query.

On tables this small, Spark scheduling overhead dominates the runtime, so fixtures run the queries concurrently and
each test checks the result of its own future.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetlens.check_sql import load_check_sql, has_check_sql
from fleetlens.registry import all_queries
from fleetlens.sources.scratch import materialize
from tests.support import assert_matches_sql, write_tables

QUERIES = all_queries()


def run_for_selected_tests(request, run_query):
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    names = {test.callspec.params["name"] for test in tests}
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {name: pool.submit(run_query, name) for name in sorted(names)}


@pytest.fixture(scope="module")
def no_cross_joins(spark):
    """Fail when a DataFrame whose plan contains a cross join is written, cached, counted or collected."""

    def with_plan_check(action):
        def wrapper(df, *args):
            plan = df.select("*")._jdf.queryExecution().sparkPlan().toString()
            assert "Cartesian" not in plan and "NestedLoop" not in plan, "cross join"
            return action(df, *args)

        return wrapper

    dataframe_cls = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            dataframe_cls, "write", property(with_plan_check(dataframe_cls.write.fget))
        )
        for name in ("persist", "count", "collect"):
            patch.setattr(
                dataframe_cls, name, with_plan_check(getattr(dataframe_cls, name))
            )
        yield


@pytest.fixture(scope="module")
def comparisons(request, spark, dirty_dir, no_cross_joins):
    def compare(name):
        assert_matches_sql(
            QUERIES[name](spark, dirty_dir), dirty_dir, load_check_sql(name)
        )

    return run_for_selected_tests(request, compare)


@pytest.fixture(scope="module")
def results_without_input(request, spark, tmp_path_factory, no_cross_joins):
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"))
    return run_for_selected_tests(
        request, lambda name: QUERIES[name](spark, empty_dir).collect()
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if has_check_sql(name)])
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_no_rows_or_zero_counts(results_without_input, name):
    rows = results_without_input[name].result()
    if name in ("telemetry_integrity_audit", "telemetry_refresh"):
        assert [(row.bad_rows, row.total_rows) for row in rows] == [(0, 0)] * 13
    elif name == "active_install_flows":
        assert [row[2:] for row in rows] == [(0,) * 5] * 63 * 3
    else:
        assert rows == []


def test_cross_join_is_detected_when_materialized(spark, no_cross_joins):
    with pytest.raises(AssertionError, match="cross join"):
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))
