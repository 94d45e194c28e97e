import json
import logging
from datetime import date

import pytest

from fleetlens.operators.snapshots import (
    MODULES,
    PLATFORMS,
    SURFACE_TOTALS,
    USERS,
    stack_reports,
)
from fleetlens.plans.usage.dry_run import ReportExport, usage_snapshot_dry_run
from fleetlens.sources.files import Folder
from tests.support import Stop, at, bag, frame, sql_rows, write_tables


def test_dry_run_overwrites_previous_export(spark, tiny_dir, rough_dir, tmp_path):
    def read_json_lines(pattern):
        return [
            json.loads(line)
            for file in tmp_path.glob(f"out/{pattern}")
            for line in file.read_bytes().splitlines()
        ]

    output_dir = str(tmp_path / "out")
    unrelated_file = tmp_path / "out/users/1day/notes.txt"
    usage_snapshot_dry_run(spark, tiny_dir, output_dir)
    unrelated_file.write_text("not ours")
    # Simulate a previous export that produced two part files.
    report_dir = tmp_path / "out/modules/7day"
    (report_dir / "part-00001.json").write_bytes(
        (report_dir / "part-00000.json").read_bytes()
    )
    single_install_dir = write_tables(
        tmp_path / "in", installs=[(1, "main-app", *"1234", None, at("2024-01-05"))]
    )
    assert (
        usage_snapshot_dry_run(spark, single_install_dir, output_dir).count()
        == len(read_json_lines("**/*.json"))
        == 3
    )
    assert (tmp_path / "out/users/1day/part-00000.json").read_text() == ""

    expected = sql_rows(rough_dir, "stacked_reports")
    assert bag(usage_snapshot_dry_run(spark, rough_dir, output_dir)) == bag(expected)
    assert len(read_json_lines("**/*.json")) == len(expected)
    assert (
        len({file.parent for file in tmp_path.glob("out/**/*.json")}) == 16
        and unrelated_file.read_text() == "not ours"
    )
    records = read_json_lines("platforms/*/*.json")
    assert {tuple(record) for record in records} == {
        ("type", "platform", "arch", "user_count")
    }
    assert any(record["arch"] is None for record in records)


def test_read_rejects_partially_overwritten_export(
    spark, tiny_dir, tmp_path, monkeypatch
):
    def fail_move(*_):
        raise Stop

    usage_snapshot_dry_run(spark, tiny_dir, str(tmp_path))
    monkeypatch.setattr(Folder, "move", fail_move)
    with pytest.raises(Stop):
        usage_snapshot_dry_run(spark, tiny_dir, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="no complete export"):
        ReportExport(spark, str(tmp_path)).read()
    assert not list(tmp_path.glob("_draft*"))
