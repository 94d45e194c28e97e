"""Split texts into lines and distinguish each line's first occurrence from its exact duplicates."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.batches import (
    flatten_lists,
    offsets_to_parent_indices,
    iter_slices,
    to_struct_array,
)
from fleetlens.llm.documents import document_key, null_to_empty
from fleetlens.llm.sieve import MATCH_ALL, Sieve

# Approximate bytes of text per batch for map-side duplicate detection, which runs before the shuffle.
_COMPARE_BATCH_SIZE = 2**23


@dataclass(frozen=True)
class Lines:
    """Line ``texts``, ``lengths`` and 128-bit ``hashes`` (as int64 pairs), with per-document offsets in ``bounds``."""

    texts: pa.Array
    lengths: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def is_first(self) -> np.ndarray:
        """Return a mask of the first occurrence of each non-blank line."""
        return (
            self.first_equal(np.arange(len(self.texts))) == np.arange(len(self.texts))
        ) & self.is_filled()

    def is_filled(self) -> np.ndarray:
        """Return a mask of the lines that contain anything other than ASCII whitespace."""
        return (self.lengths > 0) & ~pc.ascii_is_space(self.texts).to_numpy(
            zero_copy_only=False
        )

    def first_equal(self, ranks: np.ndarray) -> np.ndarray:
        """Return, for each line, the minimum rank among lines with the same hash."""
        digests = pa.Array.from_buffers(
            pa.binary(16), len(self.texts), [None, pa.py_buffer(self.hashes.ravel())]
        )
        group_ids = digests.dictionary_encode().indices.to_numpy()
        min_ranks = np.full(len(ranks), ranks.max())
        np.minimum.at(min_ranks, group_ids, ranks)
        return min_ranks[group_ids]


def split_lines(texts: pa.Array) -> Lines:
    """Split the texts on line feeds and compute each line's length and hash."""
    lines, offsets = flatten_lists(pc.split_pattern(texts, "\n"))
    digests = b"".join(
        map(
            xxhash.xxh3_128_digest,
            lines.cast(pa.large_binary()).to_numpy(zero_copy_only=False),
        )
    )
    lengths = pc.utf8_length(lines).to_numpy().astype(np.int64)
    return Lines(
        lines, lengths, np.frombuffer(digests, np.int64).reshape(-1, 2), offsets
    )


def mark_exact_duplicates(
    docs: DataFrame, wanted: Sieve = MATCH_ALL, wanted_below: float = 0
) -> DataFrame:
    """Return the location (``place``) of each non-blank line, with ``is_copy`` set if it duplicates an earlier line.

    Each first occurrence is returned once, with its ``length`` and a 64-bit id (``name``). The ``line`` text is
    included if the id passes the ``wanted`` filter or the length is less than ``wanted_below``. Each task detects its
    local duplicates and salts their ids, so a very frequent line does not skew its reducer. Partitions are sorted by
    length, so readers that filter on length can skip most pages of the stored result.
    """
    keyed_docs = docs.select(
        document_key().alias("document"), null_to_empty().alias("text")
    )
    location_ddl = f"place STRUCT<document: {keyed_docs.schema['document'].dataType.simpleString()}, position: INT>"
    assign_ids = partial(_assign_line_ids, wanted=wanted, wanted_below=wanted_below)
    lines = keyed_docs.mapInArrow(
        assign_ids,
        f"{location_ddl}, name BIGINT, check BIGINT, length INT, line STRING",
    )
    # Pack the length and half of the id into the sort prefix so that Spark rarely has to compare full rows.
    sort_prefix = F.expr(
        "shiftleft(bigint(zeroifnull(length)), 32) | shiftrightunsigned(name, 32)"
    )
    window = Window.partitionBy(sort_prefix, "name", "check").orderBy("place")
    ranked = lines.repartition("name").withColumns(
        {"rank": F.rank().over(window), "number": F.row_number().over(window)}
    )
    marked = ranked.withColumn("is_copy", F.expr("length IS NULL OR rank > 1")).filter(
        "is_copy OR number = 1"
    )
    return marked.selectExpr(
        "place", "is_copy", "name", "length", "IF(is_copy, NULL, line) AS line"
    )


def _assign_line_ids(
    batches: Iterator[pa.RecordBatch], wanted: Sieve, wanted_below: float
) -> Iterator[pa.RecordBatch]:
    """Assign a hash id to each non-blank line. Known duplicates get a salted id and null text and length."""
    for batch in batches:
        keys = batch["document"]
        for texts in iter_slices(batch["text"], _COMPARE_BATCH_SIZE):
            documents = keys[: len(texts)]
            keys = keys[len(texts) :]
            lines = split_lines(texts)
            doc_indices = offsets_to_parent_indices(lines.bounds)
            positions = np.arange(len(doc_indices)) - lines.bounds[doc_indices]
            ranks = _rank_documents(documents)[doc_indices] << 32 | positions
            is_duplicate = lines.first_equal(ranks) < ranks
            include_text = ~is_duplicate & (
                wanted.may_hold(lines.hashes[:, 0]) | (lines.lengths < wanted_below)
            )
            # Deduplicate lines that come from repeated input rows.
            rows = np.unique(ranks, return_index=True)[1]
            rows = rows[lines.is_filled()[rows]]
            yield pa.record_batch(
                {
                    "place": to_struct_array(
                        document=documents.take(doc_indices[rows]),
                        position=positions[rows].astype(np.int32),
                    ),
                    "name": (lines.hashes[:, 0] + is_duplicate * ranks)[rows],
                    "check": lines.hashes[rows, 1],
                    "length": pa.array(
                        lines.lengths[rows], pa.int32(), mask=is_duplicate[rows]
                    ),
                    "line": lines.texts.take(pa.array(rows, mask=~include_text[rows])),
                }
            )


def _rank_documents(documents: pa.StructArray) -> np.ndarray:
    keys = list(zip(*(field.to_pylist() for field in documents.flatten()), strict=True))
    ranks = {key: rank for rank, key in enumerate(sorted(keys))}
    return np.array([ranks[key] for key in keys], np.int64)
