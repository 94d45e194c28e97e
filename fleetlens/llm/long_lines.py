"""Edit-distance join for long lines, whose edit threshold and segment count grow with their length.

A long line must probe with nearly all of its substrings, which are too many to shuffle. Instead, lines are
range-partitioned into blocks by length. Each cell's task indexes one block in memory and probes it with a stream of
similar-length lines from later blocks. No near-duplicate pair is missed. Once blocks reach their maximum size, the
probe volume is quadratic in corpus size, so the join runs in passes that each shuffle about one copy of the text.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.batches import sizes_to_offsets
from fleetlens.llm.line_block import LineBlock

# Approximate block size limits, in characters. Block size does not affect the result.
_SMALLEST_BLOCK, _LARGEST_BLOCK = 2**20, 2**26
_BLOCKS_PER_CORE = 4
# An index uses about ten bytes per character outside the JVM heap. This caps it at a third of the per-core heap size.
_CHARACTERS_PER_HEAP_MB = 2**15
# If a block's probe side exceeds this many blocks, the block is replicated to several cells that split the probe rows.
_BLOCKS_PER_CELL = 8
# Minimum probe batch size in bytes. Amortizes re-sorting the block's positions together with those of each batch.
_PROBE_BATCH_SIZE = 6 * 2**20


def length_cells(lines: DataFrame, characters_per_edit: int) -> Iterator[DataFrame]:
    """Yield one DataFrame of cells per pass, as input for ``later_long_lines``.

    ``lines`` must be materialized and have ``place``, ``line``, ``length`` and ``name`` columns. Within a cell, the
    block's ``indexed`` rows precede the probe rows. Neither side is sorted.
    """
    spark = lines.sparkSession
    # Safe to collect: one row per distinct length means fewer than sqrt(2 * total characters) rows.
    totals = (
        lines.groupBy("length")
        .agg(F.sum("length").alias("characters"))
        .toArrow()
        .sort_by("length")
    )
    if not len(totals):
        return
    lengths, characters = (
        column.to_numpy().astype(np.int64) for column in totals.columns
    )
    offsets = sizes_to_offsets(characters)
    max_match_lengths = lengths + lengths // characters_per_edit
    block_size = _choose_block_size(spark, int(offsets[-1]))
    first_block = offsets[np.searchsorted(max_match_lengths, lengths)] // block_size
    layout = pa.table(
        {
            "length": lengths,
            "characters": characters,
            "before": offsets[:-1],
            "first": first_block,
        }
    )
    assigned_lines = lines.join(F.broadcast(spark.createDataFrame(layout)), "length")
    assigned_lines = assigned_lines.withColumn(
        "block", F.expr(f"(before + pmod(name, characters)) DIV {block_size}")
    )

    blocks = np.arange((offsets[-1] - 1) // block_size + 1)
    loads = offsets[np.searchsorted(first_block, blocks, "right")] - blocks * block_size
    num_passes = -(-loads.sum() // max(offsets[-1], _LARGEST_BLOCK))
    pass_ids = (np.cumsum(loads) - loads // 2) // (loads.sum() // num_passes + 1)
    for start, end in _iter_runs(pass_ids):
        # A simple range predicate on length is pushed down to the scan, which skips the pages of other passes.
        pass_lengths = lengths[(first_block < end) & (offsets[1:] > start * block_size)]
        pass_lines = assigned_lines.filter(
            F.col("length").between(int(pass_lengths[0]), int(pass_lengths[-1]))
        )
        yield _build_cells(
            pass_lines,
            start,
            end,
            turns=int(loads[start:end].max() // (_BLOCKS_PER_CELL * block_size) + 1),
        )


def later_long_lines(
    batches: Iterator[pa.RecordBatch], characters_per_edit: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ``place`` of the later line of each near-duplicate pair in a ``length_cells`` partition."""
    chunks = (
        batch[start:end]
        for batch in batches
        for start, end in _iter_runs(
            2 * _to_numpy(batch["cell"]) + _to_numpy(batch["indexed"])
        )
    )
    for _, cell in groupby(chunks, lambda chunk: chunk["cell"][0].as_py()):
        sides = groupby(cell, lambda chunk: chunk["indexed"][0].as_py())
        is_indexed, build_side = next(sides)
        if not is_indexed:
            continue
        positions, lines = next(_coalesce_parts(build_side, inf))
        order = _argsort_positions(positions)
        positions = positions.take(order)
        block = LineBlock(lines[order], characters_per_edit)
        is_duplicate = block.own_copies()
        for _, probe_side in sides:
            for probe_positions, lines in _coalesce_parts(
                probe_side, _PROBE_BATCH_SIZE
            ):
                matched = block.search(
                    lines,
                    _count_before(positions, probe_positions),
                    copies=is_duplicate,
                )
                yield pa.record_batch({"place": probe_positions.filter(matched)})
        yield pa.record_batch({"place": positions.filter(is_duplicate)})


def follows_close_long_line(
    cells: pa.RecordBatch, characters_per_edit: int
) -> np.ndarray:
    """Return a mask of lines with an earlier near duplicate in their ``other`` block.

    Expects complete cells sorted by ``cell`` and ``place``.
    """
    matched = np.zeros(len(cells), bool)
    for start, end in _iter_runs(_to_numpy(cells["cell"])):
        lines, blocks, probe_blocks = (
            _to_numpy(cells[name][start:end]) for name in ("line", "block", "other")
        )
        matched[start:end] = LineBlock(lines, characters_per_edit, blocks).search(
            lines, np.arange(len(lines)), probe_blocks
        )
    return matched


def _coalesce_parts(
    chunks: Iterator[pa.RecordBatch], size: float
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Concatenate chunks into (positions, lines) batches of at least ``size`` bytes. The last may be smaller."""
    positions, lines, buffered_bytes = [], [], 0
    for chunk in chunks:
        # Copy the positions so they do not keep the source batch's text in memory.
        positions.append(pa.concat_arrays([chunk["place"]]))
        lines.append(_to_numpy(chunk["line"]))
        buffered_bytes += chunk.nbytes
        if buffered_bytes >= size:
            yield pa.concat_arrays(positions), np.concatenate(lines)
            positions, lines, buffered_bytes = [], [], 0
    if positions:
        yield pa.concat_arrays(positions), np.concatenate(lines)


def _argsort_positions(positions: pa.Array) -> np.ndarray:
    """Return the indices that sort ``positions``, comparing structs field by field."""
    fields = pa.table({"place": positions})
    while any(map(pa.types.is_struct, fields.schema.types)):
        fields = fields.flatten()
    return _to_numpy(
        pc.sort_indices(fields, [(name, "ascending") for name in fields.column_names])
    ).view(np.int64)


def _count_before(positions: pa.Array, probe_positions: pa.Array) -> np.ndarray:
    """Count the ``positions`` that precede each of the ``probe_positions``."""
    order = _argsort_positions(pa.concat_arrays([probe_positions, positions]))
    counts = np.empty_like(order)
    counts[order] = np.cumsum(order >= len(probe_positions))
    return counts[: len(probe_positions)]


def _choose_block_size(spark: SparkSession, characters: int) -> int:
    """Choose the largest block size that fits in memory and keeps all cores busy, as fewer blocks mean fewer probes."""
    conf = spark.sparkContext._jsc.getConf()
    heap_mb_per_core = conf.getSizeAsMb("spark.executor.memory", "1g") // conf.getInt(
        "spark.executor.cores", 1
    )
    balanced_size = (
        characters // (_BLOCKS_PER_CORE * spark.sparkContext.defaultParallelism) + 1
    )
    return max(
        min(balanced_size, heap_mb_per_core * _CHARACTERS_PER_HEAP_MB, _LARGEST_BLOCK),
        _SMALLEST_BLOCK,
    )


def _build_cells(lines: DataFrame, start: int, end: int, turns: int) -> DataFrame:
    """Build ``turns`` cells for each block in ``[start, end)``, with one partition per cell."""
    target_blocks = F.sequence(
        F.greatest("first", F.lit(start)), F.least("block", F.lit(end - 1))
    )
    replicated = lines.filter(f"first < {end} AND block >= {start}").withColumn(
        "host", F.explode(target_blocks)
    )
    salt_expr = f"explode(IF(host = block, sequence(0L, {turns - 1}L), array(pmod(xxhash64(name), {turns}))))"
    cell_expr = f"int((host - {start}) * {turns} + turn) AS cell"
    cells = replicated.withColumn("turn", F.expr(salt_expr)).selectExpr(
        cell_expr, "host = block AS indexed", "place", "line"
    )
    # A single numeric sort key lets Spark sort by prefix without comparing full rows.
    return cells.repartitionById((end - start) * turns, "cell").sortWithinPartitions(
        F.expr("2 * cell - int(indexed)")
    )


def _iter_runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the (start, end) indices of each run of equal values."""
    return pairwise(
        [*np.flatnonzero(np.diff(values, prepend=~values[:1])).tolist(), len(values)]
    )


def _to_numpy(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)
