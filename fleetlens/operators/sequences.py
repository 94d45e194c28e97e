"""Run detection (gaps and islands) over each key's ordered rows, for keys that may be too large for one task.

A hot key is split into slices of consecutive rows. Window functions run within each slice, and a summary with one row
per slice carries offsets and boundary values between slices.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.rows import get_shuffle_partitions, skew_join
from fleetlens.sources.scratch import materialize

MAX_UNSLICED_ROWS = 50_000
MAX_BROADCAST_KEYS = 1_000_000
# Target rows sorted per task, regardless of input size. Slices are smaller, since several may hash to one partition.
ROWS_PER_TASK = 250_000
_SLICES_PER_TASK = 5


def runs(
    rows: DataFrame,
    key: str,
    order_by: Sequence[str],
    state: Sequence[str],
    max_unsliced: int = MAX_UNSLICED_ROWS,
) -> DataFrame:
    """Return one row per maximal run of a key's consecutive rows with equal ``state`` columns (null-safe).

    Exact duplicates are dropped, after which ``order_by`` must be unique within a key. The result contains the run's
    first row, its sequence number ``seq``, its ``length``, the previous run's state (``before``), and the next run's
    first row (``after``).
    """
    columns = [*order_by, *state]
    sliced = _assign_slices(rows.select(key, *columns), key, order_by, max_unsliced)
    run_starts = materialize(
        _with_sequence_context(sliced, key, order_by, state)
        .filter(~F.col("_before").eqNullSafe(F.struct(*state)))
        .selectExpr(
            key,
            "_slice",
            *columns,
            "_before AS before",
            "_position AS start",
            "_total AS rows",
        )
    )
    run_starts = run_starts.repartition(
        _estimate_partition_count(run_starts, run_starts.count()), key, "_slice"
    )
    run_length = F.coalesce("_after.start", F.col("rows") + 1) - F.col("start")
    return _with_sequence_context(
        run_starts, key, order_by, [*columns, "start"]
    ).select(
        key,
        F.col("_position").alias("seq"),
        *columns,
        run_length.alias("length"),
        "before",
        F.col("_after").alias("after"),
    )


def _assign_slices(
    rows: DataFrame, key: str, order_by: Sequence[str], max_unsliced: int
) -> DataFrame:
    """Deduplicate rows and add ``_slice``: 0 for regular keys, positive and increasing with ``order_by`` for hot keys."""
    is_hot = F.col("count") > max_unsliced
    key_groups = (
        rows.groupBy(key)
        .count()
        .groupBy(is_hot.alias("_long"), F.when(is_hot, F.col(key)).alias(key))
    )
    group_sizes = materialize(key_groups.agg(F.sum("count").alias("_rows")))
    totals = group_sizes.selectExpr(
        "count_if(_long)", "sum(IF(_long, _rows, 0))", "zeroifnull(sum(_rows))"
    )
    hot_key_count, hot_row_count, total_row_count = totals.first()
    num_partitions = _estimate_partition_count(rows, total_row_count)
    hot_keys = group_sizes.filter("_long").select(key)
    if hot_key_count == 0:
        return (
            rows.repartition(num_partitions, key)
            .distinct()
            .withColumn("_slice", F.lit(0))
        )
    if hot_key_count <= MAX_BROADCAST_KEYS:
        hot_keys = F.broadcast(hot_keys)
    regular_rows = skew_join(rows, hot_keys, [key], "left_anti").withColumn(
        "_slice", F.lit(0)
    )
    num_slices = _estimate_partition_count(rows, _SLICES_PER_TASK * hot_row_count)
    range_partitioned = (
        skew_join(rows, hot_keys, [key], "left_semi")
        .distinct()
        .repartitionByRange(num_slices, key, *order_by)
    )
    # Materialize because the range boundaries are nondeterministic across evaluations.
    hot_rows = materialize(
        range_partitioned.withColumn("_slice", F.spark_partition_id() + 1)
    )
    return (
        regular_rows.unionByName(hot_rows)
        .repartition(num_partitions, key, "_slice")
        .distinct()
    )


def _estimate_partition_count(rows: DataFrame, row_count: int) -> int:
    """Derive the partition count from the row count, since Spark sizes tasks by compressed bytes and never adds more."""
    spark = rows.sparkSession
    return max(
        row_count // ROWS_PER_TASK + 1,
        min(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)),
    )


def _with_sequence_context(
    rows: DataFrame, key: str, order_by: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Add per-key window results that span slice boundaries.

    ``_position`` is the row number and ``_total`` is the key's row count. ``_before`` and ``_after`` are the lag and
    lead of ``value_columns``.
    """
    value = F.struct(*value_columns)
    sort_key = F.struct(*order_by)
    key_window = Window.partitionBy(key).orderBy("_slice")
    slice_boundaries = (
        rows.filter("_slice > 0")
        .groupBy(key, "_slice")
        .agg(
            F.count("*").alias("size"),
            F.min_by(value, sort_key).alias("first"),
            F.max_by(value, sort_key).alias("last"),
        )
        .select(
            key,
            "_slice",
            (F.sum("size").over(key_window) - F.col("size")).alias("_position"),
            F.sum("size").over(Window.partitionBy(key)).alias("_total"),
            F.lag("last").over(key_window).alias("_before"),
            F.lead("first").over(key_window).alias("_after"),
        )
    )
    slice_window = Window.partitionBy(key, "_slice").orderBy(*order_by)
    full_slice_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.join(slice_boundaries, [key, "_slice"], "left").withColumns(
        {
            "_position": F.zeroifnull("_position") + F.row_number().over(slice_window),
            "_total": F.coalesce("_total", F.count("*").over(full_slice_window)),
            "_before": F.coalesce(F.lag(value).over(slice_window), "_before"),
            "_after": F.coalesce(F.lead(value).over(slice_window), "_after"),
        }
    )
