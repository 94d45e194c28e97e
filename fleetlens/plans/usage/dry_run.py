"""Dry run of the usage job: export the reports as JSON Lines for inspection, without validation or history updates."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.snapshots import REPORTS, Report, stack_reports
from fleetlens.policy import USAGE, UsagePolicy
from fleetlens.session import run_concurrently
from fleetlens.sources.files import Folder
from fleetlens.sources.parquet import ParquetSource, Source
from fleetlens.sources.scratch import new_scratch_path

ALL_TIME = "all"
STATUS_FILE, COMPLETE = "_status", "complete"


class ReportExport:
    """An export folder of ``<report>/<period>/part-<number>.json`` files, overwritten on each run.

    Executors write all reports to a hidden staging directory, and the files are then moved into place. Leftover part
    files from a larger export are truncated so that readers see only the latest rows. Other files are not modified.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        if not folder:
            raise ValueError("the dry run needs a destination")
        self.spark = spark
        self.folder = folder

    def replace(self, source: Source, policy: UsagePolicy) -> None:
        """Export every report and period. A period without rows gets one empty part file."""
        root = Folder(self.spark, self.folder)
        with root.draft() as staging_dir:

            def stage_report(report: Report) -> None:
                period = F.col("type") if report.periodic else F.lit(ALL_TIME)
                writer = (
                    report.build(source, policy)
                    .withColumn("period", period)
                    .write.partitionBy("period")
                )
                writer.json(
                    f"{self.folder}/{staging_dir}/{report.name}",
                    ignoreNullFields=False,
                    compression="none",
                )

            def publish_report(report: Report) -> None:
                for period in _period_names(report):
                    self._move_parts(
                        root,
                        f"{staging_dir}/{report.name}/period={period}",
                        f"{report.name}/{period}",
                    )

            run_concurrently(self.spark, stage_report, REPORTS)
            root.write(STATUS_FILE, "being replaced")
            run_concurrently(self.spark, publish_report, REPORTS)
            root.write(STATUS_FILE, COMPLETE)

    def read(self) -> DataFrame:
        """Return the union of all exported reports. Raise ``FileNotFoundError`` if the export is missing or partial."""
        root = Folder(self.spark, self.folder)
        if not root.has(STATUS_FILE) or root.read(STATUS_FILE) != COMPLETE:
            raise FileNotFoundError(f"{self.folder} holds no complete export")

        def read_report(report: Report) -> DataFrame:
            schema = ", ".join(
                f"{name} {'BIGINT' if name == report.measure else 'STRING'}"
                for name in report.columns
            )
            files = [
                f"{self.folder}/{report.name}/{period}/part-*.json"
                for period in _period_names(report)
            ]
            return self.spark.read.json(files, schema, mode="FAILFAST")

        return stack_reports(read_report)

    def _move_parts(self, root: Folder, staging_dir: str, target_dir: str) -> None:
        part_files = Folder(self.spark, f"{self.folder}/{staging_dir}").names()
        for index in count():
            target_path = f"{target_dir}/part-{index:05}.json"
            if index < len(part_files):
                root.move(f"{staging_dir}/{part_files[index]}", target_path)
            elif index == 0 or root.has(target_path):
                root.write(target_path, "")
            else:
                break


def usage_snapshot_dry_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    policy: UsagePolicy = USAGE,
) -> DataFrame:
    """Export every report and period as JSON, overwriting any previous export, and read the result back."""
    export = ReportExport(spark, output or new_scratch_path(spark, "dry-run"))
    export.replace(ParquetSource(spark, data_dir), policy)
    return export.read()


def _period_names(report: Report) -> list[str]:
    return [period or ALL_TIME for period in report.periods]
