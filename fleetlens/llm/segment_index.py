"""Segment index that buckets candidate lines for an edit-distance similarity join.

A line with an edit budget of ``k`` is split into ``k + 1`` segments, so any line within ``k`` edits contains one of
them unchanged at nearly the same offset. Lines are indexed by segment and length class, and probe the index with the
few substrings that could be a segment of a similar line. The number of probes is quadratic in ``k``, so this index
handles budgets up to ``EditLimits.keyed_edits`` and ``long_lines`` handles all larger ones.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from math import inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.rows import skew_join, with_expensive_columns
from fleetlens.sources.scratch import materialize

# Approximate sample size for choosing a skewed bucket's split points. The choice does not affect the result.
_LINES_PER_ESTIMATE = 256
_MAX_SUBSTRING_LENGTH = 2**31 - 1


@dataclass(frozen=True)
class EditLimits:
    """Match threshold: one edit per ``characters_per_edit`` of the shorter line, capped at ``max_edits`` if set."""

    max_edits: float = inf
    characters_per_edit: int = 10

    def __post_init__(self) -> None:
        if not 1 <= self.keyed_edits < self.characters_per_edit:
            raise ValueError(
                "characters_per_edit must be at least 2, and a given max_edits at least 1 and below it"
            )

    @property
    def keyed_edits(self) -> int:
        """The largest edit budget for which ``segment_keys`` is guaranteed to find all similar lines."""
        return (
            min(2, self.characters_per_edit - 1)
            if self.max_edits == inf
            else int(self.max_edits)
        )

    @property
    def long_from(self) -> float:
        """The minimum line length at which the edit budget exceeds ``keyed_edits``."""
        return (
            (self.keyed_edits + 1) * self.characters_per_edit
            if self.max_edits == inf
            else inf
        )


def segment_keys(limits: EditLimits) -> list[Column]:
    """Build the index keys (``segments``) and extra lookup keys (``probes``) from ``line`` and ``length``."""
    length_class = F.floor(F.col("length") / limits.characters_per_edit).cast("int")
    min_class = F.floor(
        (F.col("length") - limits.keyed_edits) / limits.characters_per_edit
    ).cast("int")
    # When similar lines fall in different length classes, the longer line probes for the shorter one.
    lower_class = F.when(min_class < length_class, min_class)
    shifts = range(-limits.keyed_edits, limits.keyed_edits + 1)
    nonzero = [shift for shift in shifts if shift]
    probes = F.concat(
        _substring_keys(length_class, nonzero, limits),
        _substring_keys(lower_class, shifts, limits),
    )
    return [
        _substring_keys(length_class, [0], limits).alias("segments"),
        probes.alias("probes"),
    ]


def bucket_members(lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the (``key``, ``row``) entries of buckets with multiple lines, at least one of them ``indexed``.

    ``lines`` has ``row``, ``length`` and the ``segment_keys`` columns. ``size`` and ``characters`` are bucket totals.
    """
    keys = F.posexplode_outer(F.array_union("segments", "probes")).alias(
        "number", "key"
    )
    entries = lines.select(
        "row", "length", *extra_cols, F.size("segments").alias("own"), keys
    ).filter("key IS NOT NULL")
    entries = entries.selectExpr(
        "key", "row", "length", *extra_cols, "number < own AS indexed"
    )
    size_aggs = [F.count("*").alias("size"), F.sum("length").alias("characters")]
    buckets = (
        entries.groupBy("key")
        .agg(*size_aggs, F.bool_or("indexed").alias("wanted"))
        .filter("wanted AND size > 1")
    )
    return skew_join(
        entries.drop("length"), buckets.drop("wanted").hint("shuffle_hash"), ["key"]
    )


def split_skewed_buckets(
    members: DataFrame, texts: DataFrame, limits: EditLimits, crowd: int
) -> DataFrame:
    """Split buckets with more than ``crowd`` lines into smaller ones, preserving all similar pairs.

    Templated lines share whole segments, so their bucket is reindexed with split points where they differ. Variants
    of one line can differ anywhere, so they are rekeyed by alphabet partition. ``texts`` maps ``row`` to ``line``.
    """
    for key_fn in (_keys_between_cuts, _keys_by_alphabet):
        members = _rekey_skewed_buckets(
            members, texts, partial(key_fn, edits=limits.keyed_edits), crowd
        )
    return members


def _rekey_skewed_buckets(
    members: DataFrame,
    texts: DataFrame,
    key_fn: Callable[[DataFrame], DataFrame],
    crowd: int,
) -> DataFrame:
    """Rekey each skewed bucket, repeating as long as each pass at least halves its size."""
    finished, is_skewed = [], F.col("size") > crowd
    while not members.filter(is_skewed).isEmpty():
        finished.append(members.filter(~is_skewed))
        lines = members.filter(is_skewed).join(texts.select("row", "line"), "row")
        rekeyed = key_fn(lines).withColumns(
            {"length": F.length("line"), "parent_size": F.col("size")}
        )
        members = materialize(bucket_members(rekeyed, "parent_size"))
        is_skewed = (F.col("size") > crowd) & (
            2 * F.col("size") <= F.col("parent_size")
        )
    return reduce(
        DataFrame.unionByName, (df.drop("parent_size") for df in [*finished, members])
    )


def _substring_keys(
    length_class: Column, shifts: range | list[int], limits: EditLimits
) -> Column:
    """Hash the substrings of ``line`` at the segment positions of a length class, offset by each of ``shifts``.

    At least one unedited segment has no more edits than segments on either side. Each segment is therefore anchored
    to the nearer end of the line, and its shift is bounded by its index from that end.
    """
    keys = F.array().cast("ARRAY<BIGINT>")
    for edits in range(1, limits.keyed_edits + 1):
        width = F.floor(length_class * limits.characters_per_edit / (edits + 1)).cast(
            "int"
        )
        starts = [
            (
                segment,
                shift
                + (
                    segment * width
                    if 2 * segment <= edits
                    else F.col("length") - (n_after + 1) * width
                ),
            )
            for segment, n_after in enumerate(range(edits, -1, -1))
            for shift in shifts
            if abs(shift) <= min(segment, n_after)
        ]
        hashes = [
            F.xxhash64(length_class, F.lit(i), F.substring("line", start + 1, width))
            for i, start in starts
        ]
        keys = F.when(length_class >= edits, F.array(*hashes)).otherwise(keys)
    return keys


def _balanced_cuts(lines: DataFrame, n_segments: int) -> DataFrame:
    """Compute segment ``starts`` for each ``key`` that divide the character entropy of its lines evenly."""
    sample = lines.filter(
        F.pmod(F.xxhash64("key", "row"), F.ceil(F.col("size") / _LINES_PER_ESTIMATE))
        == 0
    )
    char_counts = (
        sample.select("key", F.posexplode(F.split("line", "")))
        .groupBy("key", "pos", "col")
        .count()
    )
    entropies = char_counts.groupBy("key", "pos").agg(
        F.expr("ln(pow(sum(count), 2) / sum(count * count)) AS variety")
    )
    bucket_window = Window.partitionBy("key")
    cumulative_entropy = (
        F.sum("variety").over(bucket_window.orderBy("pos")) - F.col("variety") / 2
    )
    shares = entropies.withColumn(
        "share", F.try_divide(cumulative_entropy, F.sum("variety").over(bucket_window))
    )
    starts = F.array(
        *(F.count_if(F.col("share") < i / n_segments) for i in range(n_segments))
    )
    return shares.groupBy("key").agg(starts.cast("ARRAY<INT>").alias("starts"))


def _keys_between_cuts(lines: DataFrame, edits: int) -> DataFrame:
    """Key lines by entropy-balanced segments, the last of which extends to the end of the line.

    Shifts are bounded because at least one unedited segment has no more edits than segments before it.
    """

    def build_key(segment: int, shift: int) -> Column:
        start, end = (F.zeroifnull(F.get("starts", i)) for i in (segment, segment + 1))
        part = F.substring(
            "line",
            start + shift + 1,
            end - start if segment < edits else F.lit(_MAX_SUBSTRING_LENGTH),
        )
        return F.xxhash64("key", F.lit(segment), part)

    index_keys = F.array(*(build_key(i, 0) for i in range(edits + 1)))
    probes = F.array(
        *(build_key(i, shift) for i in range(edits + 1) for shift in range(-i, i + 1))
    )
    return _with_keys(
        skew_join(
            lines, materialize(_balanced_cuts(lines, edits + 1)), ["key"], "left"
        ),
        index_keys,
        probes,
    )


def _keys_by_alphabet(lines: DataFrame, edits: int) -> DataFrame:
    """Key lines by their character subsequence in each of ``2 * edits + 1`` hash partitions of the alphabet.

    An edit affects at most two partitions, so similar lines match exactly in at least one.
    """
    n_partitions = 2 * edits + 1

    def build_key(partition: int) -> Column:
        chars = F.filter(
            F.split("line", ""),
            lambda char: F.pmod(F.xxhash64("key", char), n_partitions) == partition,
        )
        return F.xxhash64("key", F.lit(partition), chars)

    keys = F.array(*map(build_key, range(n_partitions)))
    return _with_keys(
        with_expensive_columns(lines, {"keys": keys}), F.col("keys"), F.col("keys")
    )


def _with_keys(lines: DataFrame, index_keys: Column, probes: Column) -> DataFrame:
    """Set ``segments`` and ``probes``. Probe-only lines stay probe-only in the replacement buckets."""
    return lines.withColumns(
        {
            "segments": F.when(F.col("indexed"), index_keys).otherwise(F.array()),
            "probes": probes,
        }
    )
