from datetime import date

from fleetlens.operators import snapshots, usage
from fleetlens.plans.usage import reports
from fleetlens.policy import USAGE, UsagePolicy
from tests.support import at, bag, checkin, frame, write_tables

TODAY = at("2024-01-30 12:00")


def install(install_id, updated_at=TODAY, **columns):
    return {
        "id": install_id,
        "app_name": "main-app",
        "updated_at": updated_at,
        **columns,
    }


def test_normalizes_build_versions(spark):
    expected = {
        "2.4.2+100-master-aaa111": ("2.4.2-stable", "alias"),
        "3.5.1+7700-stable-abc123": ("3.5.1-stable", "stable"),
        "4.0.0-rc2+8000-stable-abc123": ("4.0.0-rc2", "stable"),
        "3.1+1-stable-a+2-stable-b": ("3.1+1-stable-a", "stable"),
        "4.1.0+8100-main-abc123": ("4.1.0", "numeric"),
        "7.0.0+9000-stable-abc123": ("7.0.0", "numeric"),
        "30.1.0+1-stable-abc": ("30.1.0", "numeric"),
        "3.1.0+5-stable-": ("3.1.0", "numeric"),
        "2024-01-15-nightly": ("2024-01-15", "numeric"),
        "12345": ("12345", "numeric"),
        **dict.fromkeys(
            ["1.2", "v3.1.0", " 3.1.0", "dev", "", None], ("other", "other")
        ),
    }
    builds_df = spark.createDataFrame(
        [(build,) for build in expected], "app_build string"
    )
    aliases_df = frame(
        spark, "build_aliases", [("2.4.2+100-master-aaa111", "2.4.2-stable")]
    )
    normalized_rows = usage.normalize_build_version(
        builds_df, aliases_df, USAGE
    ).collect()
    assert {
        build: (version, rule) for build, version, rule in normalized_rows
    } == expected


def test_periods_start_at_midnight_and_have_no_upper_bound(spark, tmp_path):
    times = {
        "at cutoff": "2024-01-29",
        "just before": "2024-01-28 23:59:59.999999",
        "oldest": "2023-12-31",
        "too old": "2023-12-30 23:59:59.999999",
        "future": "2031-01-01",
    }
    installs = [
        install(i, at(time), os_platform=name)
        for i, (name, time) in enumerate(times.items())
    ]
    installs += [
        install(10, None),
        install(11, app_name="main-app "),
        install(12, app_name="Main-App"),
    ]
    data_dir = write_tables(tmp_path, installs=installs)
    period_counts_df = (
        reports.platforms_report(spark, data_dir).groupBy("platform").count()
    )
    assert dict(period_counts_df.collect()) == {
        "at cutoff": 3,
        "just before": 2,
        "oldest": 1,
        "future": 3,
    }
    later_report_df = reports.platforms_report(
        spark, data_dir, UsagePolicy(as_of=date(2025, 1, 1))
    )
    assert {row.platform for row in later_report_df.collect()} == {"future"}


def test_null_release_is_grouped_with_literal_null_string(spark, tmp_path):
    installs = [
        install(1, os_platform="linux"),
        install(2, os_platform="linux", os_release="null"),
        install(3),
    ]
    report_df = reports.platform_stats_report(
        spark, write_tables(tmp_path, installs=installs)
    ).filter("type = '1day'")
    assert bag(report_df) == bag(
        [("1day", "linux", "null", 2), ("1day", "null", "null", 1)]
    )


def test_counts_distinct_users_per_module_name_and_zero_fills_unused_modules(
    spark, tmp_path
):
    catalog = [
        (1, "CONNECTION", "lamp", ""),
        (2, "CONNECTION", "lamp", ""),
        (3, "CONNECTION", "idle", ""),
    ]
    catalog += [
        (4, "CONNECTION", "idle", "1.0.0"),
        (5, "SURFACE", "pad", ""),
        (6, "CONNECTION", "", ""),
    ]
    usage_keys = [
        (1, 1),
        (1, 1),
        (1, 2),
        (2, 2),
        (None, 1),
        (3, 4),
        (3, 5),
        (3, 6),
        (3, 99),
        (3, None),
    ]
    data_dir = write_tables(
        tmp_path,
        known_modules=catalog,
        module_usage=[(*key, TODAY) for key in usage_keys],
    )
    report_df = reports.modules_report(spark, data_dir).filter("type = '7day'")
    assert bag(report_df) == bag([("7day", "lamp", 2), ("7day", "idle", 0)])


def test_descriptions_are_truncated_by_code_point_after_aggregation(spark, tmp_path):
    prefix = "😀" * 128
    rows = [
        (1, 1, "s", prefix + "a", None),
        (1, 1, "s", prefix + "a", None),
        (2, 1, "s", prefix + "b", None),
    ]
    data_dir = write_tables(
        tmp_path, surface_usage=[*rows, (3, None, None, None, None)]
    )
    assert bag(reports.surface_totals_report(spark, data_dir)) == bag(
        [(prefix, 1), (prefix, 1), (None, 1)]
    )


def test_rejected_rows_list_all_rule_violations(spark):
    expected = {
        ("1day", "😀" * 32, "", 2**31 - 1): [],
        ("1day", None, "x" * 17, 2**31): ["key1_null", "key2_long", "count_range"],
        ("2day", "x" * 33, None, 0): ["type_unknown", "key1_long", "key2_null"],
    }
    df = spark.createDataFrame(
        list(expected), "type string, platform string, arch string, user_count long"
    )
    valid_df, rejected_df = snapshots.split_valid_and_rejected(df, snapshots.PLATFORMS)
    assert bag(valid_df) == bag(
        row for row, violations in expected.items() if not violations
    )
    assert bag(rejected_df) == bag(
        (*row, violations) for row, violations in expected.items() if violations
    )


def test_alias_is_proposed_only_when_reference_builds_for_commit_agree(spark, tmp_path):
    builds = [
        "3.1.0+1-stable-abcdef0",
        "3.1.0+2-main-abcdef012",
        "3.1.1+3-main-abcdef0",
    ]
    builds += ["4.0.0+4-stable-1234567", "4.0.0+5-a-b-1234567"]
    installs = [
        {"id": user, "app_name": "main-app", "app_build": build}
        for user, build in enumerate(builds)
    ]
    checkins = [
        checkin(checkin_id, user, None, app_build=builds[1])
        for checkin_id, user in enumerate([1, 9, None])
    ]
    aliases = [("4.0.0+0-old-1234567", "4.0.0-rc")]
    data_dir = write_tables(
        tmp_path, installs=installs, checkins=checkins, build_aliases=aliases
    )
    expected = [
        (builds[1], "3.1.0", "3.1.0-stable", builds[0], 2),
        (builds[4], "4.0.0", None, aliases[0][0], 1),
    ]
    assert bag(reports.build_alias_proposals(spark, data_dir)) == bag(expected)
