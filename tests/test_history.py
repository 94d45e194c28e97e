from datetime import date

import pytest

from fleetlens.plans.usage import history
from fleetlens.sources.tables import Table
from tests.support import Stop, at, bag, checkin, inject_commit_failures, write_tables

EARLIER_RUNS = [
    (1, "1day", "lamp", 5, at("2024-01-01 03:00")),
    (3, "1day", "lamp", 7, at("2024-01-01 04:00")),
    (2, "1day", "lamp", 6, at("2024-01-01 04:00")),
    (9, "1day", "lamp", 0, at("2024-01-03 03:00")),
]


def test_append_preserves_existing_files_and_quarantines_long_names(spark, tmp_path):
    catalog = [(1, "CONNECTION", "lamp", ""), (2, "CONNECTION", "x" * 65, "")]
    data_dir = write_tables(
        tmp_path, module_history=EARLIER_RUNS, known_modules=catalog
    )
    output = str(tmp_path / "out")
    history.module_history_append(spark, data_dir, output)
    store = history.ModuleHistory(spark, output)
    existing_files = set(store.table.read().inputFiles())
    history.module_history_append(
        spark, data_dir, output, run_times=[at("2024-01-31 00:10")]
    )

    assert existing_files < set(store.table.read().inputFiles())
    assert sorted(row.id for row in store.table.read().collect()) == [
        1,
        2,
        3,
        *range(9, 16),
    ]
    assert store.table.read([date(2024, 1, 31)]).count() == 3
    assert bag(store.rejected.read().select("module", "violations")) == bag(
        [("x" * 65, ["key1_long"])] * 6
    )


def test_compaction_is_atomic_idempotent_and_skips_clean_partitions(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(tmp_path, module_history=EARLIER_RUNS)
    output = str(tmp_path / "out")
    store = history.ModuleHistory(spark, output)
    store.seed(spark.read.parquet(f"{data_dir}/module_history.parquet"))
    clean_files = store.table.read([date(2024, 1, 3)]).inputFiles()
    inject_commit_failures(monkeypatch, "module_history")
    with pytest.raises(Stop):
        store.compact()
    assert store.table.read().count() == 4

    for _ in range(2):
        compacted = history.history_compaction(spark, data_dir, output)
        assert bag(compacted.select("id", "user_count", "copies")) == bag(
            [(3, 7, 3), (9, 0, 1)]
        )
    assert store.table.read([date(2024, 1, 3)]).inputFiles() == clean_files


def test_backfill_overwrites_only_requested_dates(spark, tmp_path):
    output = str(tmp_path / "out")
    days = [date(2024, 1, day) for day in (1, 2, 3)]
    old_dir = write_tables(
        tmp_path / "old", checkins=[checkin(1, 1, "2024-01-01", app_build="1.0.0")]
    )
    new_dir = write_tables(
        tmp_path / "new", checkins=[checkin(1, 1, "2024-01-01", app_build="2.0.0")]
    )
    history.users_report_backfill(spark, old_dir, output, first=days[0], last=days[2])
    history.users_report_backfill(spark, new_dir, output, first=days[1], last=days[1])
    actual = (
        Table(spark, output)
        .read()
        .filter("type = '7day'")
        .select("snapshot_date", "version")
    )
    assert bag(actual) == bag(zip(days, ["1.0.0", "2.0.0", "1.0.0"], strict=True))


def test_backfill_excludes_user_after_application_switch(spark, tmp_path):
    checkins = [
        checkin(1, 1, "2024-01-01"),
        checkin(2, 1, "2024-01-03"),
        checkin(3, 1, "2024-01-03", app_name="other"),
    ]
    report = history.users_report_backfill(
        spark, write_tables(tmp_path, checkins=checkins)
    )
    assert {row.snapshot_date.day for row in report.collect()} == {1, 2}
