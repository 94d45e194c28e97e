"""K-anonymity for aggregate counts, by generalizing and suppressing small groups."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.sources.scratch import materialize


def coarsen(
    counts: DataFrame, group_cols: Sequence[str], count_col: str, min_count: int
) -> DataFrame:
    """Roll up groups to the lowest ``level`` at which ``count_col`` sums to at least ``min_count``.

    Level 0 groups by all ``group_cols``. Each later level regroups only the rows still below the threshold and nulls
    out the last remaining column. Rows still below the threshold with no columns left are suppressed.
    """
    levels, remaining = [], counts
    for level in range(len(group_cols) + 1):
        groups = materialize(
            remaining.groupBy(*group_cols[: len(group_cols) - level]).agg(
                F.sum(count_col).alias(count_col)
            )
        )
        levels.append(
            groups.filter(F.col(count_col) >= min_count).select(
                F.lit(level).alias("level"), "*"
            )
        )
        remaining = groups.filter(F.col(count_col) < min_count)
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), levels)
