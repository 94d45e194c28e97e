from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from fleetlens.sources.scratch import (
    materialize,
    release_materialized,
    get_checkpoint_dir,
)
from fleetlens.sources.tables import KeyedTable, Table, read_table
from tests.support import Stop, bag, inject_commit_failures

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 1, day) for day in (1, 2, 3))


def test_uncommitted_write_is_not_visible(spark, tmp_path, monkeypatch):
    table = Table(spark, str(tmp_path))
    table.append(spark.range(2), marks={"first": 2})
    inject_commit_failures(monkeypatch, str(tmp_path))
    with pytest.raises(Stop):
        table.replace(spark.range(5), marks={"second": 5})

    reopened = Table(spark, str(tmp_path))
    assert bag(reopened.read()) == bag([(0,), (1,)])
    assert (reopened.mark("first"), reopened.mark("second")) == (2, None)
    assert len(reopened.unused_paths()) == 1


def test_self_referencing_replace_succeeds_without_deleting_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(3))
    paths_before = set(tmp_path.rglob("*"))
    table.replace(table.read().filter("id > 0"))
    assert bag(table.read()) == bag([(1,), (2,)])
    assert paths_before < set(tmp_path.rglob("*"))
    assert [
        Path(path) in paths_before and Path(path).is_dir()
        for path in table.unused_paths()
    ] == [True]


def test_replace_partitions_overwrites_or_clears_only_listed_partitions(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), partition_by="day")
    table.append(
        spark.createDataFrame(
            [(MONDAY, 1), (TUESDAY, 2), (WEDNESDAY, 3)], "day date, n int"
        )
    )
    table.replace_partitions(
        spark.createDataFrame([(MONDAY, 10)], "day date, n int"), [MONDAY, TUESDAY]
    )
    assert bag(table.read()) == bag([(MONDAY, 10), (WEDNESDAY, 3)])
    assert all(
        "day=2024-01-03" in path for path in table.read([WEDNESDAY]).inputFiles()
    )
    assert table.read([TUESDAY]).collect() == []


def test_reader_resolves_latest_version(spark, tmp_path):
    writer = Table(spark, str(tmp_path))
    reader = Table(spark, str(tmp_path))
    for version in range(1, 7):
        writer.replace(spark.range(0), marks={"write": version})
        assert (
            reader.mark("write") == Table(spark, str(tmp_path)).mark("write") == version
        )


def test_append_rejects_schema_mismatch(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(spark.range(1))
    with pytest.raises(ValueError, match="does not match"):
        table.append(spark.range(1).selectExpr("string(id) AS id"))


def test_keyed_table_supports_upsert_delete_and_lookup(spark, tmp_path):
    table, expected = KeyedTable(spark, str(tmp_path), ["key"]), {}
    batches = [
        {"a": 1, "b": 2, None: 3, "x": None},
        {"a": None, "c": 4},
        {"a": 5, None: 6},
        {"b": None},
        {None: None},
    ]
    for batch in batches:
        table.merge(
            spark.createDataFrame(batch.items(), "key string, value int"),
            delete_when=F.isnull("value"),
        )
        expected = {
            key: value
            for key, value in {**expected, **batch}.items()
            if value is not None
        }
        assert bag(table.read()) == bag(expected.items())
    assert bag(
        table.lookup(spark.createDataFrame([("a",), ("b",)], "key string"))
    ) == bag([("a", 5)])
    assert table.unused_paths()
    assert bag(read_table(spark, str(tmp_path))) == bag(expected.items())


def test_initial_rows_are_written_once_on_first_merge(spark, tmp_path):
    initial_df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (2, "b"), (3, "c")], "key int, value string"
    )
    table = KeyedTable(spark, str(tmp_path), ["key"], initial_df)
    assert bag(table.read()) == bag(initial_df)
    table.merge(
        spark.createDataFrame([(2, None), (3, "d")], initial_df.schema),
        delete_when=F.isnull("value"),
    )
    assert bag(table.read()) == bag([(1, "a"), (3, "d")]) and table.unused_paths() == []


def test_single_key_lookup_and_merge_touch_one_partition(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.replace(spark.range(100).withColumn("value", F.lit(0)))
    files_before = set(table.read().inputFiles())
    assert (
        len(files_before) == 8 and len(table.lookup(spark.range(1)).inputFiles()) == 1
    )
    table.merge(spark.range(1).withColumn("value", F.lit(1)))
    assert (
        len(files_before - set(table.read().inputFiles()))
        == len(table.unused_paths())
        == 1
    )
    assert bag(table.read()) == bag((key, int(key == 0)) for key in range(100))


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_release_deletes_only_materialized_files(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/input")
    input_df = spark.read.parquet(f"{tmp_path}/input")
    materialized_df = materialize(spark.range(3))
    release_materialized(input_df, materialized_df, materialized_df)
    assert [
        Path(df.inputFiles()[0].removeprefix("file://")).exists()
        for df in (input_df, materialized_df)
    ] == [True, False]


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
