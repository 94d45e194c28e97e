import shutil

import pyarrow.parquet as pq
import pytest

from fleetlens.check_sql import load_check_sql
from fleetlens.plans.telemetry import retention, upkeep
from fleetlens.sources.parquet import ParquetSource
from fleetlens.sources.tables import KeyedTable, read_table
from fleetlens.streaming.ingest import stream_checkin_ingest
from tests.support import (
    Stop,
    assert_matches_sql,
    at,
    bag,
    checkin,
    frame,
    read_records,
    inject_commit_failures,
    write_tables,
)


def make_telemetry_store(spark, store_dir, **tables):
    return upkeep.TelemetryStore(
        spark,
        str(store_dir),
        {name: frame(spark, name, rows) for name, rows in tables.items()},
    )


def test_install_is_updated_only_by_strictly_newer_checkin(
    spark, tmp_path, monkeypatch
):
    noon = "2024-01-10 12:00"
    installs = [
        {"id": 1, "app_build": "kept", "updated_at": at(noon)},
        {"id": 2, "app_build": "old"},
        {"id": 3},
    ]
    checkins = [
        checkin(1, 1, noon, app_build="tie"),
        checkin(2, 2, noon, app_build="lower id"),
        checkin(3, 2, noon),
    ]
    checkins += [checkin(4, 4, "1970-01-01"), checkin(5, 4, noon, app_build="new")]
    checkins += [checkin(6, None, noon), checkin(6, None, noon), checkin(7, 1, None)]
    store = make_telemetry_store(spark, tmp_path, installs=installs)
    batch_df = frame(spark, "checkins", checkins)

    inject_commit_failures(monkeypatch, f"{tmp_path}/installs")
    with pytest.raises(Stop):
        store.merge_installs(batch_df)
    assert bag(store["installs"]) == bag(store.initial["installs"])

    expected = [
        (1, "kept", None, at(noon)),
        (2, None, None, at(noon)),
        (3, None, None, None),
    ]
    expected += [(4, "new", at("1970-01-01"), at(noon))]
    for _ in range(2):
        store.merge_installs(batch_df)
        assert bag(
            store["installs"].select("id", "app_build", "created_at", "updated_at")
        ) == bag(expected)
    assert bag(
        store.quarantine("checkins_without_user_or_time").read().select("checkin_id")
    ) == bag([(6,), (7,)])


def test_catalog_upsert_inserts_missing_rows_once(spark, dirty_dir, tmp_path):
    inserted_df = upkeep.module_catalog_upsert(spark, dirty_dir, str(tmp_path))
    assert_matches_sql(
        inserted_df.drop("id"), dirty_dir, load_check_sql("missing_catalog_rows")
    )
    assert upkeep.module_catalog_upsert(spark, dirty_dir, str(tmp_path)).collect() == []

    source = ParquetSource(spark, dirty_dir)
    catalog_df = upkeep.TelemetryStore(spark, str(tmp_path), source)["known_modules"]
    assert bag(catalog_df) == bag(source["known_modules"]) + bag(
        inserted_df.drop("first_received")
    )
    assert catalog_df.select("id").distinct().count() == catalog_df.count()


def test_module_last_seen_is_monotonic_and_invalid_rows_are_quarantined(
    spark, tmp_path
):
    catalog = [
        (1, "CONNECTION", "lamp", ""),
        (2, "CONNECTION", "lamp", "1.0"),
        (3, "CONNECTION", "lamp", None),
    ]
    existing_rows = [
        (1, 1, at("2030-01-01")),
        (1, 1, None),
        (1, 99, None),
        (None, 1, None),
    ]
    modules = [("CONNECTION", "lamp", "1.0"), ("CONNECTION", "Lamp", None)]
    store = make_telemetry_store(
        spark, tmp_path, known_modules=catalog, module_usage=existing_rows
    )
    for _ in range(2):
        store.merge_module_usage(
            frame(spark, "checkins", [checkin(1, 1, "2024-01-10", modules=modules)])
        )
        assert bag(store["module_usage"]) == bag(
            [(1, 1, at("2030-01-01")), (1, 2, at("2024-01-10")), (1, 99, None)]
        )
    assert bag(store.quarantine("module_usage_without_ids").read()) == bag(
        [(None, 1, None)]
    )
    assert [
        row.module_name
        for row in store.quarantine("uncatalogued_modules").read().collect()
    ] == ["Lamp"]


def test_surface_upsert_preserves_existing_ids(spark, dirty_dir, tmp_path):
    merged_df = upkeep.surface_last_seen_upsert(spark, dirty_dir, str(tmp_path))
    assert_matches_sql(
        merged_df.drop("id"), dirty_dir, load_check_sql("merged_surface_pairs")
    )
    rows = merged_df.collect()
    existing_ids = {row["id"] for row in read_records(dirty_dir, "surface_usage")}
    assert len({row.id for row in rows}) == len(rows)
    assert all(
        row.id not in existing_ids if row.old_id is None else row.id == row.old_id
        for row in rows
    )
    assert bag(upkeep.surface_last_seen_upsert(spark, dirty_dir, str(tmp_path))) == bag(
        rows
    )


def test_dropped_surface_row_ids_are_not_reused(spark, tmp_path):
    existing_rows = [
        (1, 7, None, "pad", None),
        (2, 7, None, "pad", None),
        (3, None, "s", "pad", None),
    ]
    store = make_telemetry_store(spark, tmp_path, surface_usage=existing_rows)
    store.merge_surface_usage(frame(spark, "checkins", []))
    surfaces = [(None, "pad"), ("", "pad"), None]
    store.merge_surface_usage(
        frame(spark, "checkins", [checkin(1, 7, "2024-01-10", surfaces=surfaces)])
    )
    assert bag(store["surface_usage"].select("id", "surface_serial")) == bag(
        [(1, None), (4, "")]
    )
    assert bag(store.quarantine("surface_usage_without_user").read()) == bag(
        existing_rows[2:]
    )


@pytest.mark.parametrize(
    ("upsert", "table"),
    [
        (upkeep.install_upsert, "installs"),
        (upkeep.module_last_seen_upsert, "module_usage"),
        (upkeep.surface_last_seen_upsert, "surface_usage"),
    ],
)
def test_first_upsert_writes_table_once_and_rerun_writes_no_rows(
    spark, tiny_dir, tmp_path, upsert, table
):
    def count_written_rows(directory):
        return sum(
            pq.read_metadata(file).num_rows for file in directory.rglob("*.parquet")
        )

    assert (
        upsert(spark, tiny_dir, str(tmp_path)).count()
        == count_written_rows(tmp_path / table)
        > 0
    )
    count_before = count_written_rows(tmp_path)
    upsert(spark, tiny_dir, str(tmp_path))
    assert count_written_rows(tmp_path) == count_before


def test_bulk_updates_are_merged_without_key_lookup(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upkeep, "BULK_ROWS", 1)
    monkeypatch.delattr(KeyedTable, "lookup")
    early, late = "2024-01-10", "2024-01-11"
    usage_fields = {
        "modules": [("CONNECTION", "lamp", None)],
        "surfaces": [(None, "pad")],
    }
    store = make_telemetry_store(
        spark,
        tmp_path,
        installs=[],
        known_modules=[],
        module_usage=[],
        surface_usage=[],
    )
    for time_by_user in ({1: early, 2: late, 3: early}, {0: late, 1: late, 2: early}):
        store.merge_all(
            frame(
                spark,
                "checkins",
                [
                    checkin(user, user, time, **usage_fields)
                    for user, time in time_by_user.items()
                ],
            )
        )
    expected_last_seen = [(0, at(late)), (1, at(late)), (2, at(late)), (3, at(early))]
    assert bag(store["installs"].select("id", "updated_at")) == bag(expected_last_seen)
    assert bag(store["module_usage"]) == bag(
        (user, 1, time) for user, time in expected_last_seen
    )
    surfaces_df = store["surface_usage"].select("id", "user_id", "last_seen")
    assert bag(surfaces_df) == bag(
        (user or 4, user, time) for user, time in expected_last_seen
    )


def test_job_output_in_source_dir_does_not_shadow_source_tables(spark, tmp_path):
    future_checkin = checkin(1, 1, "2025-01-01", received_at=at("2024-01-01"))
    data_dir = write_tables(
        tmp_path, checkins=[future_checkin, checkin(2, 2, "2024-01-01")]
    )
    installs_before = bag(upkeep.install_upsert(spark, data_dir))
    stream_checkin_ingest(spark, data_dir, output=data_dir)
    audit_df = upkeep.telemetry_refresh(
        spark, data_dir, output=data_dir, checkin_log=f"{data_dir}/accepted_checkins"
    )
    assert {
        row.total_rows for row in audit_df.filter("source = 'installs'").collect()
    } == {1}
    assert (
        bag(upkeep.install_upsert(spark, data_dir)) == installs_before
        and installs_before.total() == 2
    )


def test_interrupted_purge_preserves_outcomes_and_is_logged_once(
    spark, tmp_path, monkeypatch
):
    old = at("2023-01-29 23:59:59")
    recent = at("2023-01-30")
    installs = [
        {"id": 1, "updated_at": old},
        {"id": 2, "created_at": recent},
        {"id": 3},
    ]
    usage_rows = [(1, 9, old), (1, 9, old), (4, 9, recent), (None, 9, old)]
    store = make_telemetry_store(
        spark,
        tmp_path,
        installs=installs,
        module_usage=usage_rows,
        surface_usage=[],
        checkins=[],
    )
    inject_commit_failures(monkeypatch, f"{tmp_path}/module_usage")
    with pytest.raises(Stop):
        retention.purge(store, retention.CUTOFF)
    expected_retained = [(2, "kept", recent, 0, 1), (3, "kept", None, 0, 1)]
    expected_purged = [(1, "expired", old, 3, 0), (4, "erased", recent, 1, 0)]
    assert bag(retention.purge(store, retention.CUTOFF)) == bag(
        expected_retained + expected_purged
    )
    assert bag(retention.purge(store, retention.CUTOFF)) == bag(expected_retained)
    expected_log = [
        ("installs", "expired", 1, 1),
        ("module_usage", "expired", 2, 1),
        ("module_usage", "erased", 1, 1),
    ]
    assert bag(read_table(spark, f"{tmp_path}/retention/log")) == bag(expected_log)
    assert bag(store["module_usage"]) == bag(usage_rows[3:])

    for user in (5, 6):
        store.merge_installs(
            frame(spark, "checkins", [checkin(user, user, "2024-01-01")])
        )
        store.replace("installs", store["installs"].filter("id != 2"))
    assert bag(store["installs"].select("id")) == bag([(3,), (5,), (6,)])


def test_no_file_contains_purged_user_after_residue_is_deleted(spark, tmp_path):
    store = make_telemetry_store(
        spark, tmp_path, installs=[], module_usage=[], surface_usage=[], checkins=[]
    )
    initial_checkins = [checkin(user, user, "2024-01-01") for user in range(2, 30)] + [
        checkin(1, 1, "2020-01-01")
    ]
    for checkins in (
        [*initial_checkins, checkin(30, 1, None), checkin(31, 2, None)],
        [checkin(32, 1, "2020-02-02")],
    ):
        store.merge_installs(frame(spark, "checkins", checkins))

    def find_files_with_purged_user():
        files = [
            file
            for file in tmp_path.rglob("*.parquet")
            if "retention" not in file.relative_to(tmp_path).parts
        ]
        rows = [
            (file, row) for file in files for row in pq.read_table(file).to_pylist()
        ]
        return [file for file, row in rows if row.get("user_id", row.get("id")) == 1]

    assert bag(
        retention.purge(store, retention.CUTOFF)
        .filter("outcome != 'kept'")
        .select("user_id")
    ) == bag([(1,)])
    residue = read_table(spark, f"{tmp_path}/retention/residue").collect()
    assert sum(row.rows for row in residue) == len(find_files_with_purged_user()) == 3
    for row in residue:
        assert row.folder.startswith(str(tmp_path))
        shutil.rmtree(row.folder)
    assert (
        find_files_with_purged_user() == []
        and retention.find_purge_residue(store).isEmpty()
    )
    (tmp_path / "installs/write=wstopped/_temporary").mkdir(parents=True)
    assert bag(retention.find_purge_residue(store)) == bag(
        [(f"{tmp_path}/installs/write=wstopped", None, None)]
    )
    assert store["installs"].count() == 28
    assert bag(
        store.quarantine("checkins_without_user_or_time").read().select("user_id")
    ) == bag([(2,)])
