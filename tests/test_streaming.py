import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fleetlens.check_sql import load_check_sql
from fleetlens.policy import USAGE
from fleetlens.sources.parquet import ParquetSource
from fleetlens.sources.schemas import SCHEMAS
from fleetlens.sources.tables import KeyedTable, Table
from fleetlens.streaming import activity, ingest, live, reports, repositories
from fleetlens.streaming.live import BATCH_MARKER, is_new_batch
from tests.support import (
    arrow_table,
    assert_matches_sql,
    at,
    bag,
    checkin,
    pull_request,
    inject_commit_failures,
)


class IncrementalFileSource:
    """A source directory where one table receives files incrementally and the rest are symlinked from ``data_dir``."""

    def __init__(self, source_dir, data_dir, table):
        self.data_dir = str(source_dir)
        self.output = str(source_dir / "out")
        self.table = table
        self.files = source_dir / f"{table}.parquet"
        self.files.mkdir()
        for other_table in SCHEMAS.keys() - {table}:
            (source_dir / f"{other_table}.parquet").symlink_to(
                f"{data_dir}/{other_table}.parquet"
            )

    def deliver(self, rows):
        rows = arrow_table(self.table, rows) if isinstance(rows, list) else rows
        # Write to a hidden file, then rename it, so a running stream never reads a partial file.
        pq.write_table(rows, self.files / "_arriving")
        (self.files / "_arriving").rename(
            self.files / f"part-{len(list(self.files.iterdir()))}.parquet"
        )


@pytest.mark.parametrize(
    ("job", "table", "stopped_table", "statement"),
    [
        (ingest.stream_checkin_ingest, "checkins", "quarantine", None),
        (reports.stream_users_report, "checkins", "counts", None),
        (reports.stream_users_report, "checkins", "report", None),
        (reports.stream_modules_report, "module_usage", "counts", "modules_report"),
        (activity.stream_surface_totals, "checkins", "totals", None),
        (activity.stream_daily_active_installs, "checkins", "totals", None),
        (activity.stream_daily_active_installs, "checkins", "counted_checkins", None),
        (activity.stream_install_sessions, "checkins", "sessions", None),
        (activity.stream_install_sessions, "checkins", "counted_checkins", None),
        (repositories.stream_merge_queue, "pull_requests", "queue", None),
        (repositories.stream_compliance_status, "repo_files", "status", None),
    ],
)
def test_results_are_independent_of_order_batching_redelivery_and_restarts(
    spark, awkward_dir, tmp_path, monkeypatch, job, table, stopped_table, statement
):
    source = IncrementalFileSource(tmp_path, awkward_dir, table)
    rows = pq.read_table(f"{awkward_dir}/{table}.parquet")
    shuffled_indices = random.Random(5).sample(range(len(rows)), len(rows))
    source.deliver(rows.take(shuffled_indices[0::3]))
    job(spark, source.data_dir, source.output)

    source.deliver(rows.take(shuffled_indices[1::3] + shuffled_indices[0::30]))
    inject_commit_failures(monkeypatch, f"out/{stopped_table}")
    with pytest.raises(StreamingQueryException, match="Stop"):
        job(spark, source.data_dir, source.output)
    job(spark, source.data_dir, source.output)

    # Simulate a crash after the second batch was committed to the tables but before Spark checkpointed it.
    for commit_file in (tmp_path / "out/checkpoint/commits").glob("*1*"):
        commit_file.unlink()
    source.deliver(rows.take(shuffled_indices[2::3] + shuffled_indices[1::30]))
    assert_matches_sql(
        job(spark, source.data_dir, source.output),
        awkward_dir,
        load_check_sql(statement or job.__name__),
    )


def test_late_checkin_merges_two_sessions(spark, tiny_dir, tmp_path):
    source = IncrementalFileSource(tmp_path, tiny_dir, "checkins")
    times = [
        "2024-01-01 00:00",
        "2024-01-01 03:00",
        "2024-01-01 04:30:00.000001",
        "2024-01-01 01:30",
    ]
    source.deliver(
        [checkin(checkin_id, 1, time) for checkin_id, time in enumerate(times[:3])]
    )
    source.deliver([checkin(3, 1, times[3]), checkin(4, 1, times[3])])
    one_file_per_batch = ParquetSource(spark, source.data_dir).stream(
        "checkins", batch_bytes=1
    )
    sessions_df = activity.live_install_sessions(
        one_file_per_batch, source.output
    ).catch_up()
    assert Table(spark, f"{source.output}/sessions").mark(BATCH_MARKER) == 1
    assert bag(sessions_df) == bag(
        [(1, at(times[0]), at(times[1]), 4), (1, at(times[2]), at(times[2]), 1)]
    )


def test_late_checkin_extends_multi_day_session(spark, tiny_dir, tmp_path):
    source = IncrementalFileSource(tmp_path, tiny_dir, "checkins")
    start = at("2024-01-02 00:30")
    source.deliver(
        [checkin(hour, 1, str(start + timedelta(hours=hour))) for hour in range(121)]
    )
    activity.stream_install_sessions(spark, source.data_dir, source.output)
    source.deliver([checkin(-1, 1, "2024-01-01 23:30")])
    sessions_df = activity.stream_install_sessions(
        spark, source.data_dir, source.output
    )
    assert bag(sessions_df) == bag(
        [(1, at("2024-01-01 23:30"), at("2024-01-07 00:30"), 122)]
    )


@pytest.mark.parametrize(
    "job",
    [
        ingest.stream_checkin_ingest,
        activity.stream_daily_active_installs,
        activity.stream_install_sessions,
    ],
)
def test_batch_is_stateless_and_prunes_other_date_partitions(
    spark, tiny_dir, tmp_path, job
):
    source = IncrementalFileSource(tmp_path, tiny_dir, "checkins")
    source.deliver([checkin(day, 1, f"2024-01-{day} 12:00") for day in (10, 15, 20)])
    job(spark, source.data_dir, source.output)
    other_partition_files = {
        file: file.read_bytes()
        for file in tmp_path.glob("out/**/*=2024-01-[12]0/*.parquet")
    }
    assert other_partition_files
    # Corrupt these files so the batch fails if it reads any of them.
    for file, data in other_partition_files.items():
        file.write_bytes(bytes(len(data)))
    source.deliver(
        [
            checkin(15, 1, "2024-01-15 12:00"),
            checkin(16, 2, "2024-01-15 12:30", os_platform="linux"),
        ]
    )
    result_df = job(spark, source.data_dir, source.output)
    for file, data in other_partition_files.items():
        file.write_bytes(data)
    assert result_df.count() == 4 and not (tmp_path / "out/checkpoint/state").exists()


def test_log_compacts_date_partitions_to_keep_versions_small(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(live, "OPEN_DATE_WRITES", 3)
    monkeypatch.setattr(live, "FINISHED_DATE_WRITES", 1)
    log = Table(spark, str(tmp_path), partition_by="day")
    write_counts = []
    for checkin_id, day in enumerate([1, 1, 1, 1, 1, 2]):
        live.append_new_checkins(
            log,
            spark.range(1).selectExpr(
                f"{checkin_id} AS checkin_id", f"make_date(2024, 1, {day}) AS day"
            ),
        )
        write_counts.append(len(log.version().writes["2024-01-01"]))
    assert write_counts == [1, 2, 3, 1, 2, 1]
    assert bag(log.read().select("checkin_id")) == bag(
        (checkin_id,) for checkin_id in range(6)
    )


def test_large_batch_is_deduplicated_with_minimal_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(live, "SMALL_BATCH_ROWS", 100)
    log = Table(spark, str(tmp_path), partition_by="day")
    callback_calls = []
    for start in (0, 3900, 3900):
        ids_df = spark.range(0, 4040, 1, 4).selectExpr(
            f"{start} + id % 4000 AS checkin_id"
        )
        batch_df = ids_df.selectExpr(
            "checkin_id", "make_date(2024, 1, 1 + checkin_id % 3) AS day"
        )
        live.append_new_checkins(
            log,
            batch_df,
            first=lambda new_df, days: callback_calls.append(
                (new_df.count(), len(days))
            ),
        )
    assert callback_calls == [(4000, 3), (3900, 3), (0, 3)]
    assert bag(log.read().select("checkin_id")) == bag(
        (checkin_id,) for checkin_id in range(7900)
    )
    ids_per_file = [
        pq.read_table(file)["checkin_id"].to_pylist()
        for file in tmp_path.glob("*/day=*/*.parquet")
    ]
    assert sum(len(ids) for ids in ids_per_file if max(ids) - min(ids) < 1010) > 7000


def test_stale_update_does_not_requeue_closed_pull_request(spark, tiny_dir, tmp_path):
    source = IncrementalFileSource(tmp_path, tiny_dir, "pull_requests")
    closed_pr = pull_request(1, state="closed", updated_at=at("2024-01-09"))
    for update, expected_count in [
        (pull_request(1), 1),
        (closed_pr, 0),
        (pull_request(1, updated_at=at("2024-01-05")), 0),
    ]:
        source.deliver([update])
        assert (
            repositories.stream_merge_queue(
                spark, source.data_dir, source.output
            ).count()
            == expected_count
        )


def test_report_date_can_advance_without_new_rows(spark, tiny_dir, tmp_path):
    source = IncrementalFileSource(tmp_path, tiny_dir, "checkins")
    source.deliver([checkin(1, 1, "2024-01-29")])
    assert (
        reports.stream_users_report(
            spark, source.data_dir, source.output, USAGE
        ).count()
        == 3
    )
    later_report_df = reports.stream_users_report(spark, source.data_dir, source.output)
    assert {row.type for row in later_report_df.collect()} == {"7day", "30day"}


def test_live_report_writes_scale_with_batch_key_count(spark, tiny_dir, tmp_path):
    source = IncrementalFileSource(tmp_path, tiny_dir, "checkins")

    def run_batch_and_measure_state(user_count, day):
        paths_before = set(tmp_path.rglob("*"))
        checkin_date = f"2024-02-0{day}"
        source.deliver(
            [
                checkin(
                    10 * user + day, user, checkin_date, app_build=f"{day}.0.0+{user}"
                )
                for user in range(user_count)
            ]
        )
        report_df = reports.stream_users_report(spark, source.data_dir, source.output)
        return report_df, sum(
            file.stat().st_size
            for file in set(tmp_path.glob("out/checkpoint/state/**/*.*")) - paths_before
        )

    (_, first_bytes), (report_df, second_bytes) = run_batch_and_measure_state(
        20_000, day=3
    ), run_batch_and_measure_state(100, day=4)
    assert 0 < second_bytes < first_bytes / 30
    assert Table(spark, f"{source.output}/counts").read().count() == 20_000 + 2 * 100
    assert bag(report_df.filter("type = '1day'").drop("type")) == bag(
        [("3.0.0", 19_900), ("4.0.0", 100)]
    )


def test_live_report_count_deltas_are_compacted_periodically(
    spark, tiny_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(reports, "COUNT_WRITES", 2)
    source = IncrementalFileSource(tmp_path, tiny_dir, "checkins")
    for i, checkin_date in enumerate(["1969-12-31", "2024-02-04"]):
        source.deliver(
            [
                checkin(-i, 1, checkin_date, app_build=f'{i}.0.0 "ü"\n'),
                checkin(-9 - i, 1, checkin_date),
            ]
        )
        report_df = reports.stream_users_report(spark, source.data_dir, source.output)
    assert {row[1:] for row in report_df.collect()} == {("1.0.0", 1)}
    assert bag(
        Table(spark, f"{source.output}/counts").read().select("app_build", "count")
    ) == bag([('1.0.0 "ü"\n', 1)])


def test_running_stream_is_readable_between_batches(spark, tiny_dir, tmp_path):
    source = IncrementalFileSource(tmp_path, tiny_dir, "checkins")
    totals = activity.live_surface_totals(
        ParquetSource(spark, source.data_dir).stream("checkins"), source.output
    )
    query = totals.start(processingTime="50 milliseconds")
    try:
        for batch_id in range(4):
            source.deliver(
                [
                    checkin(
                        batch_id, batch_id // 2, "2024-01-01", surfaces=[(None, "pad")]
                    )
                ]
            )
            while (
                KeyedTable(spark, f"{source.output}/totals", ["description"]).mark(
                    BATCH_MARKER
                )
                != batch_id
            ):
                query.processAllAvailable()
            assert bag(totals.read().select("description", "count")) == bag(
                [("pad", batch_id // 2 + 1)]
            )
    finally:
        query.stop()


def test_jobs_cannot_share_output_directory(spark, tiny_dir, tmp_path):
    activity.stream_surface_totals(spark, tiny_dir, str(tmp_path))
    with pytest.raises(ValueError, match="another streaming job"):
        activity.stream_daily_active_installs(spark, tiny_dir, str(tmp_path))


def test_rejects_table_with_batch_id_ahead_of_stream(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(spark.range(1), marks={BATCH_MARKER: 7})
    assert is_new_batch(table, 8) and not is_new_batch(table, 7)
    with pytest.raises(RuntimeError, match="does not belong"):
        is_new_batch(table, 0)
