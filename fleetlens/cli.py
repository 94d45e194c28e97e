"""Command-line interface: ``usage`` for the daily job, ``import`` for exports, and one command per other query or job.

Query options are generated from the function's parameters, with each policy expanded into one option per field.
"""

import argparse
import inspect
import logging
from collections import ChainMap
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import UTC, date, datetime
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from fleetlens.plans.telemetry.upkeep import TELEMETRY_TABLES
from fleetlens.plans.usage.dry_run import ReportExport
from fleetlens.plans.usage.snapshot import IncompleteRunError, UsageSnapshotJob
from fleetlens.plans.usage.stores import DatabaseHistory
from fleetlens.policy import USAGE
from fleetlens.registry import all_queries
from fleetlens.session import build_session
from fleetlens.sources.database import Database
from fleetlens.sources.exports import import_exports
from fleetlens.sources.parquet import ParquetSource
from fleetlens.sources.tables import read_table

log = logging.getLogger("fleetlens")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = build_parser(datetime.now(UTC).replace(tzinfo=None))
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.command(build_session(), options)
    except (
        ValueError,
        FileNotFoundError,
        AnalysisException,
        IncompleteRunError,
    ) as error:
        parser.exit(1, f"{parser.prog}: error: {error}\n")


def build_parser(now: datetime) -> argparse.ArgumentParser:
    """Build the argument parser. Report dates and run times default to ``now``; other dates are required."""
    parser = argparse.ArgumentParser(
        prog="fleetlens", description="Usage and repository analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    _add_usage_command(subparsers, now)
    _add_import_command(subparsers)
    for name, query in sorted(all_queries().items()):
        _add_query_command(subparsers, name, query, now)
    return parser


def _add_usage_command(subparsers: argparse.Action, now: datetime) -> None:
    summary = "The daily usage job, on Parquet or a SQL database."
    command = subparsers.add_parser("usage", help=summary, description=summary)
    command.add_argument(
        "--source", required=True, help="folder of input tables, or a JDBC URL"
    )
    command.add_argument(
        "--destination",
        required=True,
        help="folder for history, rejected rows and run records",
    )
    command.add_argument(
        "--telemetry",
        help="output of telemetry_refresh, read in place of the source's tables",
    )
    command.add_argument(
        "--aliases",
        help="folder with build_aliases.parquet, if the source has no such table",
    )
    command.add_argument(
        "--history-url",
        help="JDBC URL of a database to keep the history tables in instead",
    )
    command.add_argument(
        "--run-time",
        type=_parse_utc_time,
        default=now,
        help="also sets the report day (default: now)",
    )
    mode = command.add_mutually_exclusive_group()
    mode.add_argument(
        "--dry-run",
        action="store_true",
        help="only export the reports as JSON to DESTINATION/dry-run",
    )
    mode.add_argument(
        "--resume",
        metavar="RUN_ID",
        help="finish a run that stopped, under its own time and settings",
    )
    for field in fields(USAGE):
        if field.name != "as_of":
            _add_option(command, field.name, field.default, now)
    command.set_defaults(command=_run_usage)


def _add_import_command(subparsers: argparse.Action) -> None:
    summary = "Turn JSON exports from the code host into input tables."
    command = subparsers.add_parser("import", help=summary, description=summary)
    command.add_argument(
        "--source",
        required=True,
        help="folder with pull_requests, repos and repo_files",
    )
    command.add_argument(
        "--destination",
        required=True,
        help="folder of input tables that has none of these yet",
    )
    command.set_defaults(
        command=lambda spark, options: import_exports(
            spark, options.source, options.destination
        )
    )


def _add_query_command(
    subparsers: argparse.Action,
    name: str,
    query: Callable[..., DataFrame],
    now: datetime,
) -> None:
    description = inspect.getdoc(query)
    command = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    command.add_argument("--source", required=True, help="folder of input tables")
    command.add_argument(
        "--result",
        help="unused path to write the returned rows to, instead of showing a few",
    )
    for setting, default in _settings(query).items():
        for option, value in (
            vars(default).items() if is_dataclass(default) else [(setting, default)]
        ):
            _add_option(command, option, value, now)
    command.set_defaults(command=partial(_run_query, query))


def _run_usage(spark: SparkSession, options: argparse.Namespace) -> None:
    source = (Database if options.source.startswith("jdbc:") else ParquetSource)(
        spark, options.source
    )
    if options.telemetry:
        source = ChainMap(
            {
                name: read_table(spark, f"{options.telemetry}/{name}")
                for name in TELEMETRY_TABLES
            },
            source,
        )
    if options.aliases:
        source = ChainMap(
            {"build_aliases": ParquetSource(spark, options.aliases)["build_aliases"]},
            source,
        )
    policy = _get_option_value(
        "policy", USAGE, {**vars(options), "as_of": options.run_time.date()}
    )
    history = (
        DatabaseHistory(Database(spark, options.history_url))
        if options.history_url
        else None
    )
    job = UsageSnapshotJob(spark, source, options.destination, history)
    if options.dry_run:
        export = ReportExport(spark, f"{options.destination}/dry-run")
        export.replace(source, policy)
        log.info("exported to %s", export.folder)
    elif options.resume:
        log.info("wrote %d unfinished tasks", len(job.resume(options.resume)))
    else:
        job.run(options.run_time, policy)


def _run_query(
    query: Callable[..., DataFrame], spark: SparkSession, options: argparse.Namespace
) -> None:
    settings = {
        name: _get_option_value(name, default, vars(options))
        for name, default in _settings(query).items()
    }
    result_df = query(spark, options.source, **settings)
    if options.result:
        result_df.write.parquet(options.result)
    else:
        result_df.show(truncate=60)


def _settings(query: Callable[..., DataFrame]) -> dict[str, object]:
    _spark, _data_dir, *parameters = inspect.signature(query).parameters.values()
    return {parameter.name: parameter.default for parameter in parameters}


def _get_option_value(name: str, default: object, options: dict[str, object]) -> object:
    if is_dataclass(default):
        return replace(
            default,
            **{
                field: _get_option_value(field, value, options)
                for field, value in vars(default).items()
            },
        )
    return tuple(options[name]) if isinstance(default, tuple) else options[name]


def _add_option(
    parser: argparse.ArgumentParser, name: str, default: object, now: datetime
) -> None:
    """Add an option, inferring its type from the library default."""
    flag = f"--{name.replace('_', '-')}"
    is_list = isinstance(default, tuple)
    value_type = type(default[0] if is_list else default)
    parse = {datetime: _parse_utc_time, date: date.fromisoformat, type(None): str}.get(
        value_type, value_type
    )
    if name == "output":
        parser.add_argument(
            flag, required=True, help="where the job keeps what it stores"
        )
    elif value_type is date and name != "as_of":
        parser.add_argument(flag, required=True, type=parse, metavar="YYYY-MM-DD")
    else:
        if value_type in (date, datetime):
            current = now if value_type is datetime else now.date()
            default = (current,) if is_list else current
        parser.add_argument(
            flag,
            type=parse,
            nargs="*" if is_list else None,
            default=default,
            help="(%(default)s)",
        )


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )
