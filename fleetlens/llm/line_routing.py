"""Distributed blocking index that assigns long lines to small candidate groups for the exact segment join.

Only minimizer labels and 64-bit line hashes (``name``) are shuffled, packed by shard. Lines with compatible labels are
grouped under their minimum hash, so two lines that share hundreds of keys are still compared about once and no pairs
are materialized.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.batches import to_binary_array, flatten_bytes, iter_slices
from fleetlens.llm.documents import null_to_empty
from fleetlens.llm.exact_lines import split_lines
from fleetlens.llm.segment_index import EditLimits
from fleetlens.llm.stretch_keys import (
    MEASURES_MASK,
    MinimizerConfig,
    class_lengths,
    find_compatible_runs,
    compute_minimizer_labels,
)
from fleetlens.operators.rows import get_shuffle_partitions, skew_join
from fleetlens.sources.scratch import materialize, materialize_iteration

# Approximate bytes of input text per batch of packed labels.
_PACK_BATCH_SIZE = 2**23
# A key is hot if more than this many lines in one batch share it.
_HOT_KEY_THRESHOLD = 8
# A task holds one shard in memory at a time. This many shards per task keeps hash partitioning roughly balanced.
_SHARDS_PER_TASK = 16


@dataclass(frozen=True)
class SegmentRouting:
    """Configuration for approximate matching of long lines.

    Near duplicates are always compared if they share an unedited minimizer window, as configured by ``stretches``,
    and usually even if they share much less. ``block_characters`` is the approximate amount of text a task searches
    at a time and does not affect recall.
    """

    stretches: MinimizerConfig = MinimizerConfig()
    block_characters: int = 2**21

    def __post_init__(self) -> None:
        if self.block_characters < 1:
            raise ValueError("block_characters must be positive")


def group_lines(
    docs: DataFrame, limits: EditLimits, routing: SegmentRouting
) -> DataFrame:
    """Assign long lines to near-duplicate candidate groups and materialize the result.

    Returns one row per line hash (``name``) and ``group``. ``size`` is the group's approximate line length.
    """
    shards = _SHARDS_PER_TASK * get_shuffle_partitions(docs.sparkSession)
    pack = partial(
        _pack_entries, limits=limits, stretches=routing.stretches, shards=shards
    )
    packed = docs.select(null_to_empty()).mapInArrow(
        pack, "shard BIGINT, entries BINARY"
    )
    schema = "group BIGINT, name BIGINT, size BIGINT, is_local BOOLEAN"
    edges = materialize(
        packed.groupBy("shard")
        .applyInArrow(lambda shard: _build_group_edges(shard, limits), schema)
        .distinct()
    )

    # Lines with a hot key inherit all group memberships of their representative.
    representatives = edges.filter("NOT is_local").selectExpr(
        "name AS group", "size", "group AS onward"
    )
    inherited = skew_join(
        edges.filter("is_local"), representatives, ["group", "size"]
    ).select("onward", "size", "name")
    members = edges.select(
        "group", "size", F.explode(F.array("group", "name")).alias("name")
    ).union(inherited)
    return materialize_iteration(
        edges, members.withColumn("group", F.xxhash64("group", "size")).distinct()
    )


def with_cells(members: DataFrame, routing: SegmentRouting) -> DataFrame:
    """Add each group's block count (``blocks``) and each line's ``cell`` to the output of ``group_lines``.

    Small groups with similar line lengths share a cell.
    """
    large_groups = (
        members.groupBy("group")
        .agg(_count_blocks("size", routing).alias("blocks"))
        .filter("blocks > 1")
    )
    # Small enough to broadcast: there is only one size per power of two.
    cell_counts = F.broadcast(
        members.groupBy("size").agg(_count_blocks("size", routing).alias("cells"))
    )
    with_counts = (
        skew_join(members, materialize(large_groups), ["group"], "left")
        .fillna(1, ["blocks"])
        .join(cell_counts, "size")
    )
    shared_cell = F.xxhash64("size", F.pmod("group", "cells"))
    block_cell = F.xxhash64("group", F.pmod("name", "blocks"))
    cell = F.when(F.col("blocks") == 1, shared_cell).otherwise(block_cell)
    return with_counts.select("name", "group", "blocks", cell.alias("cell"))


def cells_within_blocks(members: DataFrame) -> DataFrame:
    """Build cells for a self-join within each block of a ``group``."""
    return members.selectExpr(
        "cell", "place", "line", "group AS block", "group AS other"
    )


def cells_across_blocks(
    seekers: DataFrame, members: DataFrame, routing: SegmentRouting
) -> DataFrame:
    """Build cells in which ``seekers``, a subset of ``members``, probe every block of their group."""
    probe_block_counts = seekers.groupBy("group").agg(
        _count_blocks("length", routing).alias("turns")
    )

    def salt_and_replicate(
        df: DataFrame,
        salt_col: str,
        replica_col: str,
        block: Column,
        probe_block: Column,
    ) -> DataFrame:
        salted = skew_join(df, probe_block_counts, ["group"]).withColumn(
            salt_col, F.pmod("name", salt_col)
        )
        replicated = salted.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
        )
        cell = F.xxhash64("group", "turns", "blocks").alias("cell")
        return replicated.select(
            cell, "place", "line", block.alias("block"), probe_block.alias("other")
        )

    # Probe-side rows are indexed under a block that is never probed, and build-side rows probe an empty block.
    probe_side = salt_and_replicate(
        seekers, "turns", "blocks", F.lit(0), F.col("group")
    )
    return probe_side.unionByName(
        salt_and_replicate(members, "blocks", "turns", F.col("group"), F.lit(1))
    )


def _count_blocks(length_col: str, routing: SegmentRouting) -> Column:
    return F.least(F.ceil(F.sum(length_col) / routing.block_characters), F.count("*"))


def _pack_entries(
    batches: Iterator[pa.RecordBatch],
    limits: EditLimits,
    stretches: MinimizerConfig,
    shards: int,
) -> Iterator[pa.RecordBatch]:
    for texts in (
        chunk
        for batch in batches
        for chunk in iter_slices(batch.column(0), _PACK_BATCH_SIZE)
    ):
        lines = split_lines(texts)
        if len(
            rows := np.flatnonzero(
                lines.is_first() & (lines.lengths >= limits.long_from)
            )
        ):
            long_lines = lines.texts.take(rows)
            lengths = lines.lengths[rows]
            labels, line_indices = compute_minimizer_labels(
                long_lines, lengths, stretches, limits.characters_per_edit
            )
            yield _partition_into_shards(
                labels, lines.hashes[rows, 0].view(np.uint64)[line_indices], shards
            )


def _partition_into_shards(
    labels: np.ndarray, hashes: np.ndarray, shards: int
) -> pa.RecordBatch:
    """Pack (label, line hash) pairs into one binary value per shard, avoiding skew from hot keys.

    For a hot key, only the minimum line hash is sent to the key's shard, with a wildcard label. All lines with that
    key go to an arbitrary negative shard, where they are linked to this representative.
    """
    order = _argsort_labels(labels)
    labels, hashes = labels[order], hashes[order]
    is_new_key = np.concatenate([[True], labels[1:] ^ labels[:-1] > MEASURES_MASK])
    starts = np.flatnonzero(is_new_key)
    hot_keys = np.flatnonzero(
        np.add.reduceat(is_new_key | (hashes != np.roll(hashes, 1)), starts)
        > _HOT_KEY_THRESHOLD
    )
    keep = np.ones(len(labels), bool)
    local_entries = []
    for start, end in zip(
        starts[hot_keys], np.append(starts, len(labels))[hot_keys + 1], strict=True
    ):
        members = np.unique(hashes[start:end])
        labels[start], hashes[start], keep[start + 1 : end] = (
            labels[start] & ~MEASURES_MASK,
            members[0],
            False,
        )
        local_entries.append(
            np.column_stack([np.full_like(members, labels[start]), members])
        )

    labels = labels[keep]
    entries = np.concatenate([np.column_stack([labels, hashes[keep]]), *local_entries])
    shard_ids = ((labels >> 32) * np.uint64(shards) >> 32).view(np.int64)
    shard_starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    packed = to_binary_array(
        entries.ravel(), 2 * np.append(shard_starts, [len(labels), len(entries)])
    ).cast(pa.binary())
    return pa.record_batch(
        {
            "shard": np.append(
                shard_ids[shard_starts], -1 - int(hashes.sum()) % shards
            ),
            "entries": packed,
        }
    )


def _argsort_labels(labels: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort the labels by their high bits.

    The row index is packed into the low bits because ``sort`` is much faster than ``argsort``.
    """
    index_mask = np.uint64(2 ** len(labels).bit_length() - 1)
    sort_keys = labels & ~(index_mask | MEASURES_MASK) | np.arange(
        len(labels), dtype=np.uint64
    )
    return (np.sort(sort_keys) & index_mask).view(np.int64)


def _build_group_edges(shard: pa.Table, limits: EditLimits) -> pa.Table:
    """Link each line hash (``name``) to the minimum hash (``group``) in its run of compatible labels.

    Self-edges are dropped. ``size`` is the approximate line length.
    """
    labels, hashes = (
        flatten_bytes(shard["entries"].combine_chunks())[0]
        .view(np.uint64)
        .reshape(-1, 2)
        .T
    )
    order = _argsort_labels(labels)
    order = order[np.argsort(labels[order], kind="stable")]
    run_members, starts = find_compatible_runs(
        labels[order], limits.characters_per_edit
    )
    labels = labels[order[run_members]]
    hashes = hashes[order[run_members]]
    groups = np.repeat(
        np.minimum.reduceat(hashes, starts), np.diff(starts, append=len(hashes))
    )
    edges = {
        "group": groups.view(np.int64),
        "name": hashes.view(np.int64),
        "size": class_lengths(labels),
    }
    return pa.table(
        {**edges, "is_local": np.full(len(hashes), shard["shard"][0].as_py() < 0)}
    ).filter(groups != hashes)
