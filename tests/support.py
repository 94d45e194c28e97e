"""Test helpers for building small input tables and comparing results."""

import base64
import hashlib
import random
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlens.check_sql import load_check_sql
from fleetlens.sources.files import Folder
from fleetlens.sources.schemas import SCHEMAS

at = datetime.fromisoformat

NULLABLE_COLUMNS = {
    "installs": [
        "app_name",
        "app_build",
        "os_platform",
        "os_release",
        "os_arch",
        "created_at",
        "updated_at",
    ],
    "known_modules": ["module_type", "module_name", "module_version"],
    "module_usage": ["user_id", "module_id", "last_seen"],
    "surface_usage": ["user_id", "surface_serial", "surface_description", "last_seen"],
    "checkins": [
        "user_id",
        "seen_at",
        "app_name",
        "app_build",
        "os_platform",
        "os_release",
        "modules",
        "surfaces",
    ],
    "pull_requests": ["repo_archived", "author", "closed_at", "merged_at"],
    "repos": ["archived", "default_branch", "pushed_at"],
    "repo_files": ["content"],
}
TABLES_WITH_DUPLICATES = [
    "module_usage",
    "surface_usage",
    "checkins",
    "pull_requests",
    "repos",
    "repo_files",
]


def write_noisy_copy(source_dir: str, target_dir: Path) -> str:
    """Copy the tables in random row order, injecting nulls and exact duplicates where they are allowed."""
    for name in SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = []
        for row in table.to_pylist():
            # Seed from the row contents so that existing duplicates stay identical.
            rng = random.Random(repr(row))
            row.update(
                {
                    column: None
                    for column in NULLABLE_COLUMNS.get(name, [])
                    if rng.random() < 0.03
                }
            )
            rows += [row] * (
                3 if name in TABLES_WITH_DUPLICATES and rng.random() < 0.05 else 1
            )
        random.Random(0).shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
    return str(target_dir)


def arrow_table(name: str, rows: list) -> pa.Table:
    """Build the named input table in Arrow from tuples or dicts. Columns missing from a dict are null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def frame(spark, name: str, rows: list) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows).to_pylist(), SCHEMAS[name])


def write_tables(data_dir: Path, **tables: list) -> str:
    """Write the input tables to ``data_dir`` and return its path. Unspecified tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_records(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def sql_rows(data_dir: str, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in run_sql(data_dir, load_check_sql(name)).to_pylist()
    ]


def bag(rows) -> Counter:
    """Return the rows as a multiset, converting lists to tuples and rounding floats to ten significant digits."""

    def normalize(value):
        if isinstance(value, list | tuple):
            return tuple(map(normalize, value))
        return float(f"{value:.10g}") if isinstance(value, float) else value

    return Counter(
        map(normalize, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_matches_sql(result_df: DataFrame, data_dir: str, statement: str) -> None:
    expected = run_sql(data_dir, statement)
    assert result_df.columns == expected.column_names
    assert bag(result_df) == bag(tuple(row.values()) for row in expected.to_pylist())


def git_sha(data: bytes) -> str:
    return hashlib.sha1(b"blob %d\0%s" % (len(data), data)).hexdigest()


def repo_file(repo: str, path: str, content: str | bytes = "") -> tuple:
    data = content.encode() if isinstance(content, str) else content
    return repo, path, git_sha(data), base64.encodebytes(data).decode()


def checkin(
    checkin_id: int, user_id: int | None, seen_at: str | None, **columns
) -> dict:
    seen_ts = at(seen_at) if seen_at else None
    defaults = {
        "checkin_id": checkin_id,
        "user_id": user_id,
        "seen_at": seen_ts,
        "received_at": seen_ts or at("2024-01-01"),
    }
    return {**defaults, "app_name": "main-app", **columns}


def pull_request(
    pr_id: int, title: str = "Bump left-pad from 1.0.0 to 1.0.1", **columns
) -> dict:
    """Build an open, bot-authored dependency bump that passes all triage checks. ``columns`` overrides the defaults."""
    return {
        "id": pr_id,
        "number": pr_id,
        "title": title,
        "html_url": f"https://code.example/pull/{pr_id}",
        "repository_url": "https://code.example/repos/acme/plugin-module-lamp",
        "owner": "acme",
        "repo_archived": False,
        "is_pr": True,
        "author": {"login": "bot[bot]", "app": "bot"},
        "state": "open",
        "created_at": at("2024-01-01"),
        "updated_at": at("2024-01-02"),
        **columns,
    }


class Stop(Exception):
    """Simulates the process being killed."""


def inject_commit_failures(monkeypatch, path_part: str, times: int = 1) -> None:
    """Make the next ``times`` commits under a matching path fail after their rows have been written."""
    original_publish = Folder.publish
    remaining_failures = [None] * times

    def failing_publish(folder, name, text):
        if remaining_failures and path_part in folder.path:
            remaining_failures.pop()
            raise Stop(folder.path)
        original_publish(folder, name, text)

    monkeypatch.setattr(Folder, "publish", failing_publish)
