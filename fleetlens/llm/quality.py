"""Quality rules: remove boilerplate lines repeated across a host's documents and flag low-content documents."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.batches import (
    sizes_to_offsets,
    flatten_lists,
    to_list_array,
    offsets_to_parent_indices,
    map_slices,
    split_words,
    to_struct_array,
)
from fleetlens.llm.documents import (
    left_join_null_safe,
    null_to_empty,
    with_struct_fields,
    remove_lines,
)
from fleetlens.llm.text_measures import text_measures
from fleetlens.operators.rows import skew_join
from fleetlens.sources.scratch import materialize, materialize_iteration


@dataclass(frozen=True)
class QualityLimits:
    """Thresholds for boilerplate detection and document quality checks.

    A line is boilerplate for a host if it appears in more than ``max_line_documents`` of its documents. To cover small
    hosts, a line also qualifies if it appears in at least ``min_line_documents`` documents and in more than
    ``max_line_percent`` percent of the host's documents.
    """

    max_line_documents: int = 20
    min_line_documents: int = 3
    max_line_percent: int = 5
    min_words: int = 20
    max_repeat_percent: int = 30
    max_removed_percent: int = 70


def apply_quality_rules(
    docs: DataFrame, host: str = "source", limits: QualityLimits = QualityLimits()
) -> DataFrame:
    """Remove boilerplate from ``text`` and add quality flags, keeping every row of ``docs``.

    Lines are compared after lowercasing, collapsing whitespace and replacing each run of digits with 0; blank lines are
    kept. Each host's documents are deduplicated by text before counting, so duplicate rows and exact copies do not turn
    each other's lines into boilerplate. Null is treated as a regular host value. Added columns:

    - the ``text_measures`` columns, computed before any removal;
    - ``base_failed``: the text had too few words (including null or empty text), or too many in repeated windows;
    - ``removed_lines`` and ``n_removed_words``: the positions and total word count of the boilerplate lines;
    - ``depleted``: boilerplate removal left too few words, or removed too large a share;
    - ``kept``: neither ``base_failed`` nor ``depleted``.
    """
    doc_key = F.struct(
        F.col(host).alias("host"), F.xxhash64(null_to_empty()).alias("text_hash")
    )
    lines = map_slices(
        _hash_lines,
        "ARRAY<STRUCT<position: INT, line_hash: BIGINT, words: INT>>",
        null_to_empty(),
    )
    hashed_docs = materialize(
        docs.select(doc_key.alias("document"), lines.alias("lines")).dropDuplicates(
            ["document"]
        )
    )
    removals = materialize_iteration(
        hashed_docs, _boilerplate_by_document(hashed_docs, limits)
    )

    n_words = F.col("n_words")
    n_removed = F.coalesce("n_removed_words", F.lit(0))
    base_failed = (n_words < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeat_percent * n_words
    )
    too_few_remaining = (n_words - n_removed < limits.min_words) | (
        100 * n_removed > limits.max_removed_percent * n_words
    )
    depleted = (n_removed > 0) & too_few_remaining
    flagged_docs = left_join_null_safe(
        with_struct_fields(docs, text_measures(null_to_empty())), doc_key, removals
    ).withColumns(
        {
            "removed_lines": F.coalesce("removed_lines", F.array()),
            "n_removed_words": n_removed,
            "base_failed": base_failed,
            "depleted": depleted,
            "kept": ~base_failed & ~depleted,
        }
    )
    return remove_lines(flagged_docs, F.col("removed_lines"))


def _boilerplate_by_document(
    hashed_docs: DataFrame, limits: QualityLimits
) -> DataFrame:
    """Return the positions and total word count of each document's boilerplate lines.

    Only hashes are shuffled, and partial aggregation emits one count per host and line per task, even for hot keys.
    """
    host_sizes = hashed_docs.groupBy("document.host").agg(
        F.count("*").alias("host_documents")
    )
    frequencies = (
        hashed_docs.select(
            "document.host",
            F.explode(F.array_distinct("lines.line_hash")).alias("line_hash"),
        )
        .groupBy("host", "line_hash")
        .count()
    )
    exceeds_max_count = F.col("count") > limits.max_line_documents
    meets_min_count = F.col("count") >= limits.min_line_documents
    exceeds_max_percent = 100 * F.col("count") > limits.max_line_percent * F.col(
        "host_documents"
    )
    boilerplate = skew_join(
        frequencies.filter(exceeds_max_count | meets_min_count), host_sizes, ["host"]
    ).filter(exceeds_max_count | exceeds_max_percent)
    occurrences = hashed_docs.select("document", "document.host", F.inline("lines"))
    return (
        skew_join(
            occurrences,
            boilerplate.select("host", "line_hash"),
            ["host", "line_hash"],
            "left_semi",
        )
        .groupBy("document")
        .agg(
            F.sort_array(F.collect_list("position")).alias("removed_lines"),
            F.sum("words").alias("n_removed_words"),
        )
    )


def _hash_lines(texts: pa.Array) -> pa.Array:
    normalised_texts = pc.replace_substring_regex(pc.utf8_lower(texts), "[0-9]+", "0")
    lines, line_offsets = flatten_lists(pc.split_pattern(normalised_texts, "\n"))
    words, word_offsets = split_words(lines)
    normalised_lines = pc.binary_join(
        to_list_array(words.cast(pa.binary()), word_offsets), b" "
    ).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, normalised_lines), np.uint64, len(lines)
    ).view(np.int64)
    positions = (
        np.arange(len(lines)) - line_offsets[offsets_to_parent_indices(line_offsets)]
    )
    word_counts = np.diff(word_offsets)
    non_blank_lines = to_struct_array(
        position=positions, line_hash=hashes, words=word_counts
    ).filter(word_counts > 0)
    return to_list_array(
        non_blank_lines, sizes_to_offsets(word_counts > 0)[line_offsets]
    )
