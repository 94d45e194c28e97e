"""Exactly-once ingestion of check-ins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.text import first_label
from fleetlens.sources.parquet import ParquetSource
from fleetlens.sources.scratch import computed, new_scratch_path
from fleetlens.sources.tables import Table
from fleetlens.streaming.live import LiveTable, append_new_checkins


def live_checkin_log(checkins: DataFrame, folder: str) -> LiveTable:
    """Append valid check-ins to ``accepted_checkins``, partitioned by received date, and quarantine the rest."""
    spark = checkins.sparkSession
    accepted = Table(spark, f"{folder}/accepted_checkins", partition_by="received_date")
    quarantine = Table(
        spark, f"{folder}/quarantine/invalid_checkins", partition_by="received_date"
    )
    errors = {
        "no_user": F.isnull("user_id"),
        "no_time": F.isnull("seen_at"),
        "future": F.expr("seen_at > received_at"),
    }
    derived_columns = {
        "status": first_label(errors, otherwise="ok"),
        "received_date": F.to_date("received_at"),
    }

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        append_new_checkins(accepted, batch.filter("status = 'ok'"))
        with computed(batch.filter("status != 'ok'")) as invalid:
            append_new_checkins(quarantine, invalid)

    def read() -> DataFrame:
        return accepted.read().unionByName(quarantine.read())

    return LiveTable(checkins.withColumns(derived_columns), folder, process_batch, read)


def stream_checkin_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each check-in exactly once into a date-partitioned table or quarantine, and return its status."""
    checkins = ParquetSource(spark, data_dir).stream("checkins")
    ingested = live_checkin_log(
        checkins, output or new_scratch_path(spark, "checkin-log")
    ).catch_up()
    count_exprs = [
        "array_size(modules) AS module_count",
        "array_size(surfaces) AS surface_count",
    ]
    return ingested.selectExpr(
        "checkin_id", "status", "user_id", "seen_at", "received_date", *count_exprs
    )
