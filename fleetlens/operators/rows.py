"""Common DataFrame operations, implemented to tolerate skewed keys."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.sources.scratch import materialize, release_materialized

# Adaptive query execution (AQE) still splits a join well enough at up to this many output rows per input row.
_FAN_OUT_THRESHOLD = 8
MAX_WINDOW_ROWS = 50_000
# The bitmap filter allocates one 64-bit row per key, up to this limit. A saturated bitmap filters nothing out.
_MOST_BITMAP_ROWS = 2**19


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_expensive_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns that are evaluated only once per row, regardless of downstream operations.

    After ``withColumns``, Catalyst inlines a column's expression into every filter that references it, so a file
    may be decoded dozens of times. A generator acts as an optimization barrier, even if it yields a single row.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )


def get_latest_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    where: Column | None = None,
) -> DataFrame:
    """Return the latest row per key by ``order_by``, using an aggregation so each task shuffles one row per key.

    With ``where``, keys whose latest row fails the predicate are dropped. This is equivalent to filtering afterwards,
    but avoids shuffling the payload columns of failing rows.
    """
    payload = F.struct(*(name for name in df.columns if name not in keys))
    latest = F.max_by(
        payload if where is None else F.when(where, payload), F.struct(*order_by)
    )
    return (
        df.groupBy(*keys)
        .agg(latest.alias("last"))
        .filter("last IS NOT NULL")
        .select(*keys, "last.*")
    )


def skew_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe join on keys that may be skewed in ``facts``.

    AQE splits a skewed partition only if both sides come directly from a shuffle and no downstream operator
    relies on the join's partitioning, which is rarely the case next to an aggregation on the same keys. Null-safe
    equality partitions differently from any aggregation, so this join always gets its own shuffles and can always be
    split. A side that turns out to be small is still broadcast.
    """
    key_aliases = {key: f"_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return facts.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def split_by_candidate_keys(
    df: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches for the keys in ``wanted``. Matching is null-safe.

    ``df`` is not shuffled, and only a bounded bitmap is broadcast, regardless of the size of ``wanted``. Each result
    re-evaluates ``wanted``, so it should be cached or materialized.
    """
    num_slots = min(wanted.count() + 1, _MOST_BITMAP_ROWS)
    key_hash = F.xxhash64(*keys)
    slot = F.pmod(F.shiftright(key_hash, 6), num_slots)
    bit_index = F.pmod(key_hash, 64).cast("int")
    bits = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    ).alias("_bits")
    joined = df.join(
        F.broadcast(wanted.groupBy(slot.alias("_slot")).agg(bits)),
        slot == F.col("_slot"),
        "left",
    )
    is_candidate = F.bit_get(F.zeroifnull("_bits"), bit_index) == 1
    return joined.filter(is_candidate).select(df.columns), joined.filter(
        ~is_candidate
    ).select(df.columns)


def block_join(
    left: DataFrame, right: DataFrame, keys: list[str], block_rows: int = 128
) -> DataFrame:
    """Perform a many-to-many inner join, distributing high fan-out keys across tasks. Each side is read twice.

    AQE detects skew by input size, so it misses a task that expands a few rows into millions. Both sides of a large
    key are therefore salted into blocks, and the join is partitioned by block pair. Falls back to a regular join if no
    key has a high fan-out.
    """
    num_partitions = get_shuffle_partitions(left.sparkSession)

    def count_by_key(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(keys).agg(F.count("*").alias(name))

    block_counts = {
        name: F.least(F.ceil(F.col(name) / block_rows), F.lit(num_partitions))
        for name in ("_row", "_column")
    }
    has_high_fan_out = F.least("_row", "_column") > _FAN_OUT_THRESHOLD
    block_grids = (
        count_by_key(left, "_row")
        .join(count_by_key(right, "_column"), keys)
        .withColumns({**block_counts, "_multiplies": has_high_fan_out})
    )
    large_keys = materialize(block_grids.filter("_row * _column > 1"))
    if large_keys.filter("_multiplies").isEmpty():
        non_key_columns = [
            name for name in left.columns + right.columns if name not in keys
        ]
        return skew_join(left.dropna(subset=keys), right, keys).select(
            *keys, *non_key_columns
        )
    salted_keys = [*keys, "_row", "_column"]

    def salt_and_replicate(
        df: DataFrame, salt_column: str, replica_column: str
    ) -> DataFrame:
        with_block_counts = skew_join(
            df, large_keys.drop("_multiplies"), keys, "left"
        ).fillna(1, [salt_column, replica_column])
        salted = with_block_counts.withColumn(
            salt_column, F.pmod(F.xxhash64(*df.columns), salt_column)
        )
        return salted.withColumn(
            replica_column, F.explode(F.sequence(F.lit(0), F.col(replica_column) - 1))
        ).repartition(num_partitions, *salted_keys)

    joined = salt_and_replicate(left, "_row", "_column").join(
        salt_and_replicate(right, "_column", "_row").hint("merge"), salted_keys
    )
    return joined.drop("_row", "_column")


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add a global 1-based row number in ``order_by`` order without moving all rows to a single partition.

    Rows are range-partitioned and numbered within each partition, then offset by the row count of earlier partitions.
    """
    position_columns = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(position_columns))
    # Collects only one row per shuffle partition.
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.count("*"), F.max("_place")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    total = 0
    for partition_id, row_count, max_row_id in partition_stats:
        total += row_count
        offsets[partition_id] = total - max_row_id
    offset = F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")[F.col("_range")]
    return sorted_df.select(
        *df.columns, (F.col("_place") + offset).alias(output_column)
    )


def with_row_number_by_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    output_column: str,
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add a 1-based row number per key in ``order_by`` order, breaking ties arbitrarily.

    Keys with more than ``max_window_rows`` rows use a range-partitioned sort instead of a window. The input is read up
    to three times.
    """
    row_number = (
        F.row_number().over(Window.partitionBy(key).orderBy(*order_by)).cast("long")
    )
    hot_keys = materialize(
        df.groupBy(key).count().filter(F.col("count") > max_window_rows).select(key)
    )
    if hot_keys.isEmpty():
        return df.withColumn(output_column, row_number)
    # A materialized tie-breaker allows a partition boundary to fall between otherwise equal rows.
    tie_breaker = F.monotonically_increasing_id()
    hot_rows = materialize(
        skew_join(df, hot_keys, [key], "left_semi").withColumn("_tie", tie_breaker)
    )
    ranked = with_global_row_number(hot_rows, [key, *order_by, "_tie"], "_overall")
    release_materialized(hot_rows)
    offsets = ranked.groupBy(key).agg((F.min("_overall") - 1).alias("_offset"))
    numbered_hot_rows = skew_join(ranked, offsets, [key]).withColumn(
        output_column, F.col("_overall") - F.col("_offset")
    )
    numbered_regular_rows = skew_join(df, hot_keys, [key], "left_anti").withColumn(
        output_column, row_number
    )
    return numbered_regular_rows.unionByName(
        numbered_hot_rows.select(numbered_regular_rows.columns)
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group with their ``rank``. Spark also applies the limit before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= limit)
