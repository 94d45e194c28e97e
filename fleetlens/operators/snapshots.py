"""Usage report definitions and the validation rules for their history tables."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import all_labels
from fleetlens.functions.times import PERIODS, timestamp_ntz_literal
from fleetlens.operators import usage
from fleetlens.policy import UsagePolicy
from fleetlens.sources.parquet import Source

MAX_COUNT = 2**31 - 1


@dataclass(frozen=True)
class Report:
    """A usage report definition: its build function, label columns with their maximum widths, and count column."""

    name: str
    build: Callable[[Source, UsagePolicy], DataFrame]
    widths: Mapping[str, int]
    measure: str = "user_count"
    periodic: bool = True

    @property
    def periods(self) -> list[str | None]:
        """The periods that are written separately, or ``[None]`` for a non-periodic report written as a whole."""
        return [*PERIODS] if self.periodic else [None]

    @property
    def columns(self) -> list[str]:
        """The report's columns, excluding the snapshot timestamp."""
        return [*(["type"] if self.periodic else []), *self.widths, self.measure]


USERS = Report(
    "users",
    lambda tables, policy: usage.users_by_version(
        tables["installs"], tables["build_aliases"], policy
    ),
    {"version": 64},
)
MODULES = Report(
    "modules",
    lambda tables, policy: usage.users_by_catalog_module(
        tables["known_modules"], tables["module_usage"], policy
    ),
    {"module": 64},
)
PLATFORMS = Report(
    "platforms",
    lambda tables, policy: usage.users_by_platform_arch(tables["installs"], policy),
    {"platform": 32, "arch": 16},
)
PLATFORM_STATS = Report(
    "platform_stats",
    lambda tables, policy: usage.users_by_release_group(tables["installs"], policy),
    {"platform": 32, "release_group": 64},
)
SURFACE_COUNTS = Report(
    "surface_counts",
    lambda tables, policy: usage.truncate_label(
        usage.surfaces_by_period(tables["surface_usage"], policy)
    ),
    {"description": usage.DESCRIPTION_WIDTH},
    measure="count",
)
SURFACE_TOTALS = Report(
    "surface_totals",
    lambda tables, policy: usage.truncate_label(
        usage.surfaces_all_time(tables["surface_usage"])
    ),
    {"description": usage.DESCRIPTION_WIDTH},
    measure="count",
    periodic=False,
)
REPORTS = (USERS, MODULES, PLATFORMS, PLATFORM_STATS, SURFACE_COUNTS, SURFACE_TOTALS)


def with_snapshot_timestamp(
    df: DataFrame, report: Report, run_time: datetime
) -> DataFrame:
    """Add the run timestamp ``ts``, truncated to seconds, and fill null counts with 0."""
    return df.fillna(0, [report.measure]).withColumn(
        "ts", timestamp_ntz_literal(run_time.replace(microsecond=0))
    )


def with_violations(df: DataFrame, report: Report) -> DataFrame:
    """Add ``violations``, listing every history table constraint that the row violates. Widths are in code points."""
    violation_checks = {}
    if report.periodic:
        violation_checks["type_unknown"] = F.isnull("type") | ~F.col("type").isin(
            PERIODS
        )
    for position, (label, width) in enumerate(report.widths.items(), start=1):
        violation_checks[f"key{position}_null"] = F.isnull(label)
        violation_checks[f"key{position}_long"] = F.length(label) > width
    violation_checks["count_range"] = F.col(report.measure) > MAX_COUNT
    return df.withColumn("violations", all_labels(violation_checks))


def split_valid_and_rejected(
    df: DataFrame, report: Report
) -> tuple[DataFrame, DataFrame]:
    """Return the rows that are valid for the history table, and the rejected rows with their ``violations``."""
    validated = with_violations(df, report)
    return validated.filter("size(violations) = 0").drop(
        "violations"
    ), validated.filter("size(violations) > 0")


def stack_reports(
    get_report_df: Callable[[Report], DataFrame], *extra_columns: str
) -> DataFrame:
    """Union all reports into a common schema: ``report, type, key1, key2, n`` and ``extra_columns``."""

    def to_common_schema(report: Report) -> DataFrame:
        null_expr = "CAST(NULL AS STRING)"
        key1, key2, *_ = [*report.widths, null_expr]
        return get_report_df(report).selectExpr(
            f"'{report.name}' AS report",
            f"{'type' if report.periodic else null_expr} AS type",
            f"{key1} AS key1",
            f"{key2} AS key2",
            f"CAST({report.measure} AS BIGINT) AS n",
            *extra_columns,
        )

    return reduce(DataFrame.unionByName, map(to_common_schema, REPORTS))
