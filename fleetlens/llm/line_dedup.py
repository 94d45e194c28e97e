"""Corpus-wide removal of exact and near-duplicate lines.

Exact duplicates are detected by hash first, so even a very frequent line enters the edit-distance join only once.
That join shuffles segment keys, and only lines that share a key are co-located and verified.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import count
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.documents import left_join_null_safe, document_key, remove_lines
from fleetlens.llm.edit_distance import (
    SKETCH_BITS_PER_EDIT,
    bigram_sketches,
    within_edits,
)
from fleetlens.llm.exact_lines import mark_exact_duplicates
from fleetlens.llm.line_routing import (
    SegmentRouting,
    cells_across_blocks,
    cells_within_blocks,
    group_lines,
    with_cells,
)
from fleetlens.llm.long_lines import (
    follows_close_long_line,
    later_long_lines,
    length_cells,
)
from fleetlens.llm.segment_index import (
    EditLimits,
    bucket_members,
    segment_keys,
    split_skewed_buckets,
)
from fleetlens.llm.sieve import Sieve
from fleetlens.operators.rows import get_shuffle_partitions, skew_join
from fleetlens.sources.scratch import (
    materialize,
    materialize_iteration,
    short_lived_shuffles,
)

# Approximate line and character limits for each block of a bucket. A task processes two blocks at a time.
BLOCK_LINES = 2048
BLOCK_CHARACTERS = 2**22
_DUPLICATE_COLUMNS = ("exact_lines", "near_lines")

# Takes complete cells sorted by (cell, place) and returns a mask of lines with an earlier near duplicate.
_Search = Callable[[pa.RecordBatch], np.ndarray]


def deduplicate_lines(
    docs: DataFrame,
    limits: EditLimits = EditLimits(),
    block_lines: int = BLOCK_LINES,
    routing: SegmentRouting | None = None,
) -> DataFrame:
    """Remove lines from ``text`` that are exact or near duplicates of an earlier line, keeping all rows of ``docs``.

    Lines are ordered by document id, then position, and compared with all earlier lines, including removed ones, so no
    two remaining lines match. Blank lines and null texts are preserved, and a text that loses all its lines becomes
    empty. Duplicate rows count as one document and get the same result. The added columns ``exact_lines`` and
    ``near_lines`` hold the positions of the removed exact and near duplicates, respectively.

    By default, all long lines of similar length are searched against each other, so no pair is missed, but part of the
    cost is quadratic on a large corpus. ``routing`` enables approximate matching, which may miss a pair of long lines
    if every minimizer window contains an edit.
    """
    with short_lived_shuffles(docs.sparkSession):
        lines = materialize(_find_candidate_lines(docs, limits, routing))
        near_duplicates = _find_short_near_duplicates(lines, limits, block_lines)
        if limits.long_from < inf:
            near_duplicates = near_duplicates.unionByName(
                _find_long_near_duplicates(lines, limits, routing)
            )
        removals = materialize_iteration(
            lines, _positions_by_document(lines.filter("is_copy"), near_duplicates)
        )
    marked = left_join_null_safe(docs, document_key(), removals).withColumns(
        {name: F.coalesce(name, F.array()) for name in _DUPLICATE_COLUMNS}
    )
    return remove_lines(marked, F.concat(*_DUPLICATE_COLUMNS))


def _positions_by_document(
    exact_duplicates: DataFrame, near_duplicates: DataFrame
) -> DataFrame:
    exact = exact_duplicates.selectExpr(
        "place.document", "place.position AS exact_lines", "NULL AS near_lines"
    )
    removed = exact.union(
        near_duplicates.selectExpr("place.document", "NULL", "place.position")
    )
    # A document's lines are spread across all tasks, so map-side aggregation would not help.
    # The aggregation is sort-based, and sorting by a numeric hash is much faster than sorting by a struct.
    by_document = removed.repartition("document").groupBy(
        F.xxhash64("document").alias("hash"), "document"
    )
    return by_document.agg(
        *(F.sort_array(F.collect_set(name)).alias(name) for name in _DUPLICATE_COLUMNS)
    ).drop("hash")


def _find_candidate_lines(
    docs: DataFrame, limits: EditLimits, routing: SegmentRouting | None
) -> DataFrame:
    """Return the exact duplicates and the first occurrence of each near-duplicate candidate.

    ``is_short`` marks first occurrences that could match a short line. With routing, a first occurrence has one row
    per ``group``.
    """
    short_cutoff = limits.long_from + limits.keyed_edits
    is_short = ~F.col("is_copy") & (F.col("length") < short_cutoff)
    if routing is None or limits.long_from == inf:
        return mark_exact_duplicates(docs).withColumn("is_short", is_short)
    members = group_lines(docs, limits, routing)
    lines = mark_exact_duplicates(
        docs, Sieve.of(members, "name"), short_cutoff
    ).withColumn("is_short", is_short)
    groups = with_cells(members, routing).withColumnRenamed("name", "member")
    grouped = lines.join(groups, F.expr("name = member AND NOT is_copy"), "left").drop(
        "member"
    )
    return grouped.filter("is_copy OR is_short OR group IS NOT NULL")


def _find_short_near_duplicates(
    lines: DataFrame, limits: EditLimits, block_lines: int
) -> DataFrame:
    """Return first-occurrence positions of lines with an earlier near duplicate, where either line is short."""
    distinct_lines = (
        lines.filter("is_short").select("place", "line", "length").distinct()
    )
    short_lines = materialize(
        distinct_lines.withColumn("row", F.monotonically_increasing_id())
    )
    texts = short_lines.select("row", "place", "line")
    members = materialize(
        bucket_members(short_lines.select("row", "length", *segment_keys(limits)))
    )
    return _verify_candidates(
        split_skewed_buckets(members, texts, limits, block_lines).join(texts, "row"),
        limits,
        block_lines,
    )


def _find_long_near_duplicates(
    lines: DataFrame, limits: EditLimits, routing: SegmentRouting | None
) -> DataFrame:
    """Return first-occurrence positions of long lines that are near duplicates of an earlier long line."""
    long_lines = lines.filter(~F.col("is_copy") & (F.col("length") >= limits.long_from))
    if routing is None:
        join = partial(later_long_lines, characters_per_edit=limits.characters_per_edit)
        positions = long_lines.select("place")
        passes = length_cells(long_lines, limits.characters_per_edit)
        matches = (
            materialize(cells.mapInArrow(join, positions.schema)) for cells in passes
        )
        return reduce(DataFrame.unionByName, matches, positions.limit(0))
    search = partial(
        follows_close_long_line, characters_per_edit=limits.characters_per_edit
    )
    members = long_lines.filter("group IS NOT NULL")
    matches = materialize(_search_cells(cells_within_blocks(members), search))
    if members.filter("blocks > 1").isEmpty():
        return matches
    # In a large near-duplicate group, almost every line matches within its block, so few need a cross-block search.
    large_groups = materialize(members.filter("blocks > 1"))
    unmatched = materialize(skew_join(large_groups, matches, ["place"], "left_anti"))
    return matches.unionByName(
        _search_cells(cells_across_blocks(unmatched, large_groups, routing), search)
    )


def _verify_candidates(
    members: DataFrame, limits: EditLimits, block_lines: int
) -> DataFrame:
    """Return positions of lines with an earlier near duplicate in their bucket, using one cell per block pair."""
    required_blocks = F.ceil(
        F.greatest(F.col("size") / block_lines, F.col("characters") / BLOCK_CHARACTERS)
    )
    num_blocks = F.least(required_blocks, "size")
    block = F.pmod(F.xxhash64("place"), num_blocks)
    paired = members.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    cell = F.xxhash64("key", F.least(block, "other"), F.greatest(block, "other"))
    cells = paired.select(cell.alias("cell"), "place", "indexed", "line")
    return _search_cells(cells, partial(_has_earlier_match, limits=limits))


def _search_cells(cells: DataFrame, search: _Search) -> DataFrame:
    # An explicit partition count stops AQE from coalescing these small but compute-heavy partitions.
    sorted_cells = cells.repartition(
        get_shuffle_partitions(cells.sparkSession), "cell"
    ).sortWithinPartitions("cell", "place")
    return sorted_cells.mapInArrow(
        partial(_find_near_duplicates, search=search), cells.select("place").schema
    )


def _find_near_duplicates(
    batches: Iterator[pa.RecordBatch], search: _Search
) -> Iterator[pa.RecordBatch]:
    for cells in _iter_complete_cells(batches):
        yield cells.select(["place"]).filter(search(cells))


def _iter_complete_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered = []
    for batch in batches:
        cell_ids = batch["cell"].to_numpy()
        last_cell_start = np.searchsorted(cell_ids, cell_ids[-1])
        if last_cell_start:
            yield pa.concat_batches([*buffered, batch[:last_cell_start]])
            buffered = []
        buffered.append(batch[last_cell_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def _has_earlier_match(cells: pa.RecordBatch, limits: EditLimits) -> np.ndarray:
    """Return a mask of lines with an earlier near duplicate in the same cell.

    All lines scan backward in lockstep and each stops at its first match, which avoids materializing the pairs.
    """
    lines = cells["line"].to_numpy(zero_copy_only=False)
    is_indexed = cells["indexed"].to_numpy(zero_copy_only=False)
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    edit_thresholds = np.minimum(
        lengths // limits.characters_per_edit, limits.keyed_edits
    )
    sketches = bigram_sketches(lines)
    cell_starts = np.searchsorted(cells["cell"].to_numpy(), cells["cell"].to_numpy())
    matched = np.zeros(len(lines), bool)
    pending = np.arange(len(lines))
    for lag in count(1):
        pending = pending[(pending - lag >= cell_starts[pending]) & ~matched[pending]]
        if not len(pending):
            return matched
        sketch_distances = np.bitwise_count(sketches[pending] ^ sketches[pending - lag])
        candidates = pending[
            sketch_distances <= SKETCH_BITS_PER_EDIT * limits.keyed_edits
        ]
        for later in candidates[is_indexed[candidates] | is_indexed[candidates - lag]]:
            max_edits = int(min(edit_thresholds[later], edit_thresholds[later - lag]))
            matched[later] = within_edits(lines[later], lines[later - lag], max_edits)
