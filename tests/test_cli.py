import json

import pytest

from fleetlens.cli import build_parser
from fleetlens.operators.snapshots import USERS, stack_reports
from fleetlens.plans.triage.merges import merge_plan
from fleetlens.policy import EXPORT_TIME
from fleetlens.sources.tables import Table
from tests.support import bag, pull_request, sql_rows, write_tables


def run(spark, *args):
    options = build_parser(now=EXPORT_TIME).parse_args([str(arg) for arg in args])
    options.command(spark, options)


@pytest.mark.parametrize(
    "arguments",
    [
        ["usage", "--source", "in"],
        ["usage", "--destination", "out"],
        ["merge_plan", "--source", "in"],
        ["users_report_backfill", "--source", "in", "--output", "out"],
    ],
)
def test_exits_when_required_paths_or_dates_are_missing(spark, arguments):
    with pytest.raises(SystemExit):
        run(spark, *arguments)


def test_cli_options_are_passed_to_policy(spark, tmp_path):
    prs = [
        pull_request(number, owner="globex", repository_url="repos/addon-x")
        for number in (1, 2, 3)
    ]
    data_dir = write_tables(tmp_path, pull_requests=prs)
    output = tmp_path / "plan"
    options = [
        "--owner",
        "globex",
        "--repo-prefixes",
        "addon-",
        "theme-",
        "--newest",
        2,
    ]
    run(spark, "merge_plan", "--source", data_dir, "--output", output, *options)
    assert bag(Table(spark, str(output)).read().select("id", "decision")) == bag(
        [(1, "merge"), (2, "merge")]
    )


def test_writes_result_and_defaults_report_date_to_today(spark, tiny_dir, tmp_path):
    run(spark, "users_report", "--source", tiny_dir, "--result", tmp_path / "result")
    assert bag(spark.read.parquet(str(tmp_path / "result"))) == bag(
        sql_rows(tiny_dir, "users_report")
    )
