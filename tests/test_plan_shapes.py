"""Check the main queries' scans and physical plans to catch performance regressions."""

import re
from base64 import b64decode

import pytest

from fleetlens.operators.checkins import reported_modules
from fleetlens.operators.compliance import compute_file_changes
from fleetlens.plans.compliance.sync import compliance_scorecard
from fleetlens.plans.insights.modules import top_modules_by_platform
from fleetlens.plans.triage.stages import newest_candidates
from fleetlens.plans.usage import reports
from fleetlens.policy import COMPLIANCE, USAGE
from fleetlens.sources.parquet import ParquetSource


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def find_table_scans(plan: str, table: str) -> list[str]:
    return [node for node in plan.split("\n\n") if f"/{table}.parquet" in node]


def columns_read(scan: str) -> set[str]:
    return set(re.findall(r"[<,](\w+):", scan.partition("ReadSchema:")[2]))


@pytest.mark.parametrize(
    ("report", "table", "columns"),
    [
        (reports.users_report, "installs", {"app_name", "app_build", "updated_at"}),
        (
            reports.platforms_report,
            "installs",
            {"app_name", "os_platform", "os_arch", "updated_at"},
        ),
        (
            reports.platform_stats_report,
            "installs",
            {"app_name", "os_platform", "os_release", "updated_at"},
        ),
        (reports.modules_report, "module_usage", {"user_id", "module_id", "last_seen"}),
        (
            reports.surface_counts_report,
            "surface_usage",
            {"id", "surface_description", "last_seen"},
        ),
    ],
)
def test_report_uses_single_scan_with_column_pruning_and_pushdown(
    spark, tiny_dir, plan_of, report, table, columns
):
    plan = plan_of(report(spark, tiny_dir))
    (scan,) = find_table_scans(plan, table)
    assert columns_read(scan) == columns
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(\w+,2023-12-31", scan)
    assert "Python" not in plan


def test_sync_scans_content_column_only_where_required(spark, tiny_dir, plan_of):
    plan = plan_of(compliance_scorecard(spark, tiny_dir))
    metadata_scan, content_scan, config_scan = find_table_scans(plan, "repo_files")
    assert columns_read(metadata_scan) == {"repo", "path", "sha"}
    assert all(
        "StringStartsWith(repo,plugin-module-)" in scan
        for scan in (content_scan, config_scan)
    )
    assert "EqualTo(path,.yarnrc.yml)" in config_scan
    plan_tree = plan.partition("\n\n")[0]
    (udf_scan_id,) = re.findall(
        r"ArrowEvalPython.*?Scan parquet +(\(\d+\))", plan_tree, re.DOTALL
    )
    assert config_scan.strip().startswith(udf_scan_id)


def test_compute_file_changes_reads_only_config_file_content(spark):
    path_expr = f"IF(id = 0, '{COMPLIANCE.config_path}', string(id)) AS path"
    files = spark.range(50).selectExpr("'lamp' AS repo", path_expr, "'old' AS sha")
    content_expr = f"IF(path = '{COMPLIANCE.config_path}', '', raise_error('content was read')) AS content"
    patch = ("lamp", 4, COMPLIANCE.config_path, "patch", '{"run": false}', "old")
    actions = spark.createDataFrame(
        [patch], ["repo", "step", "path", "action", "payload", "base_sha"]
    )
    (changed,) = compute_file_changes(
        files.selectExpr("*", content_expr), actions.hint("merge"), COMPLIANCE
    ).collect()
    assert b64decode(changed.content) == b"run: false\n"


def test_reported_modules_prunes_nested_version_field(spark, tiny_dir, plan_of):
    (scan,) = find_table_scans(
        plan_of(reported_modules(ParquetSource(spark, tiny_dir)["checkins"], USAGE)),
        "checkins",
    )
    assert columns_read(scan) == {
        "user_id",
        "seen_at",
        "modules",
        "module_type",
        "module_name",
    }


def test_top_n_limit_is_applied_before_shuffle(spark, tiny_dir, plan_of):
    assert "TakeOrderedAndProject" in plan_of(newest_candidates(spark, tiny_dir))
    assert re.search(
        r"row_number\(\), 10, Partial",
        plan_of(top_modules_by_platform(spark, tiny_dir)),
    )
