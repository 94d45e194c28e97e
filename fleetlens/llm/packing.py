"""Pack tokenized documents into fixed-length sequences, keeping similar documents adjacent."""

import json
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.batches import (
    SLICE_SIZE,
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    to_list_array,
    map_slices,
    to_struct_array,
)
from fleetlens.llm.byte_tokenizer import ByteTokenizer
from fleetlens.llm.documents import document_key, null_to_empty
from fleetlens.llm.hilbert import compute_hilbert_keys
from fleetlens.llm.word_wise import ID_TYPE
from fleetlens.sources.scratch import materialize

# Larger slices have a higher share of duplicate words, which skip the tokenizer's merge step.
_TOKENIZE_SLICE_SIZE = 3 * SLICE_SIZE


def pack_documents(
    docs: DataFrame,
    tokenizer: ByteTokenizer,
    sequence_length: int = 1024,
    dimensions: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Concatenate documents in Hilbert curve order, split them into sequences, and return one row per document piece.

    Sequences are numbered from 0 and only the last can be partial. Each piece has ``doc_id``, ``start`` and ``length``
    within its document, its ``ids``, the document's ``doc_tokens`` and ``curve_key``, and its ``sequence_id`` and
    ``offset``. Ties on the curve key are broken by id, so the result does not depend on partitioning. Null or empty
    text encodes to just the end token. Duplicate rows count as one document and are packed once.
    """
    tokenize = partial(_tokenize, tokenizer=tokenizer, dimensions=dimensions, seed=seed)
    tokens = map_slices(
        tokenize,
        "curve_key BIGINT, doc_tokens BIGINT, tokens BINARY",
        null_to_empty(),
        _TOKENIZE_SLICE_SIZE,
    )
    tokenized = docs.select(document_key().alias("document"), tokens.alias("tokenized"))
    # Sort and deduplicate without the token payload, then join it back by row id in a single, unskewed shuffle.
    tokenized = materialize(
        tokenized.select(
            F.monotonically_increasing_id().alias("row"), "document", "tokenized.*"
        )
    )
    offsets = _compute_token_offsets(
        tokenized.groupBy("document", "curve_key", "doc_tokens").agg(
            F.min("row").alias("row")
        )
    )

    doc_start = F.col("tokens_before")
    doc_end = F.col("tokens_before") + F.col("doc_tokens")
    bytes_per_token = tokenizer.stored_type.itemsize

    def build_piece(sequence_id: Column) -> Column:
        start = F.greatest(doc_start, sequence_id * sequence_length)
        length = F.least(doc_end, (sequence_id + 1) * sequence_length) - start
        packed_ids = F.substring(
            "tokens",
            ((start - doc_start) * bytes_per_token + 1).cast("int"),
            (length * bytes_per_token).cast("int"),
        )
        return F.struct(
            (start - doc_start).alias("start"),
            length.alias("length"),
            packed_ids.alias("ids"),
            sequence_id.alias("sequence_id"),
            (start % sequence_length).alias("offset"),
        )

    sequence_ids = F.sequence(
        *(
            F.call_function("div", position, F.lit(sequence_length))
            for position in (doc_start, doc_end - 1)
        )
    )
    with_offsets = tokenized.join(offsets.hint("shuffle_hash"), "row")
    pieces = with_offsets.select(
        "document.doc_id",
        "doc_tokens",
        "curve_key",
        F.inline(F.transform(sequence_ids, build_piece)),
    )
    unpack = partial(_unpack_token_ids, stored_type=tokenizer.stored_type)
    return pieces.withColumn(
        "ids", map_slices(unpack, "ARRAY<INT>", F.col("ids"), cheap=True)
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``input_ids``, plus its pieces' ``doc_ids`` and ``lengths`` for attention masks.

    A short sequence is padded to ``sequence_length``, unless its length is a power of two.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        parts.alias("parts"), F.sum("length").cast("int").alias("size")
    )
    padding = F.when(F.bit_count("size") == 1, 0).otherwise(
        sequence_length - F.col("size")
    )
    return sequences.select(
        "sequence_id",
        F.concat(F.flatten("parts.ids"), F.array_repeat(F.lit(pad_id), padding)).alias(
            "input_ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
    )


def _compute_token_offsets(doc_sizes: DataFrame) -> DataFrame:
    """Compute ``tokens_before`` per ``row``: a running sum within its range partition plus earlier partition totals."""
    sort_keys = ["curve_key", "document"]
    # Materialize because range partition bounds are sampled and could change on recomputation.
    partitioned = materialize(
        doc_sizes.repartitionByRange(*sort_keys).withColumn(
            "range", F.spark_partition_id()
        )
    )
    totals = dict(partitioned.groupBy("range").agg(F.sum("doc_tokens")).collect())
    partition_offsets = sizes_to_offsets(
        [totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))]
    ).tolist()
    partition_offset = F.from_json(
        F.lit(json.dumps(partition_offsets)), "ARRAY<BIGINT>"
    )[F.col("range")]
    running_window = (
        Window.partitionBy("range")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    tokens_before = (
        partition_offset
        + F.sum("doc_tokens").over(running_window)
        - F.col("doc_tokens")
    )
    return partitioned.select("row", tokens_before.alias("tokens_before"))


def _tokenize(
    texts: pa.Array, tokenizer: ByteTokenizer, dimensions: int, seed: int
) -> pa.Array:
    ids, offsets = tokenizer.encode(texts)
    return to_struct_array(
        curve_key=compute_hilbert_keys(ids, offsets, dimensions, seed),
        doc_tokens=np.diff(offsets),
        tokens=to_binary_array(ids.astype(tokenizer.stored_type), offsets),
    )


def _unpack_token_ids(stored: pa.Array, stored_type: np.dtype) -> pa.Array:
    data, byte_offsets = flatten_bytes(stored)
    return to_list_array(
        data.view(stored_type).astype(ID_TYPE), byte_offsets // stored_type.itemsize
    )
