"""Near-duplicate detection based on the Hamming distance between 64-bit SimHash fingerprints."""

import json
from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.batches import (
    sizes_to_offsets,
    to_list_array,
    offsets_to_parent_indices,
    map_slices,
    split_words,
)
from fleetlens.llm.documents import document_key, null_to_empty
from fleetlens.operators.graphs import connected_components
from fleetlens.operators.rows import skew_join
from fleetlens.sources.scratch import materialize

BITS = 64
HASH_SEED = 42


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Cluster documents into connected components, linking fingerprints that differ by at most ``max_distance`` bits.

    Returns one row per document with ``document`` (the key used by ``select_documents``), ``doc_id``, ``fingerprint``,
    ``component_id`` (the smallest id in the component) and ``kept`` (true for one document per component). Texts that
    are null or have no words get fingerprint 0 and are matched like any other. Duplicate rows are returned once.

    The similarity search runs on distinct fingerprints, so exact duplicates contribute only one row to it.
    """
    fingerprint = simhash(null_to_empty(), shingle_words).alias("fingerprint")
    fingerprinted = materialize(
        docs.select(document_key().alias("document"), fingerprint).distinct()
    )
    distinct = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min("document").alias("first"))
    )
    components = connected_components(
        find_similar_fingerprints(distinct.select("fingerprint"), max_distance)
    )

    clustered = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    representatives = clustered.groupBy("component").agg(F.min("first").alias("leader"))
    assignments = skew_join(components, representatives, ["component"]).selectExpr(
        "node AS fingerprint", "leader"
    )
    canonical_docs = distinct.join(assignments, "fingerprint", "left").selectExpr(
        "fingerprint", "coalesce(leader, first) AS keeper"
    )
    return skew_join(fingerprinted, canonical_docs, ["fingerprint"]).selectExpr(
        "document",
        "document.doc_id",
        "fingerprint",
        "keeper.doc_id AS component_id",
        "keeper = document AS kept",
    )


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of ``text``: the strict bitwise majority of its shingles' XXH64 hashes, including duplicates.

    Words are split on ASCII whitespace, ASCII-lowercased and joined with single spaces. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """
    return map_slices(
        partial(_compute_fingerprints, shingle_words=shingle_words), "BIGINT", text
    )


def find_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int, skew_threshold: int = 256
) -> DataFrame:
    """Return every ``source``, ``target`` pair of distinct ``fingerprint`` values within ``max_distance`` at least once.

    When split into ``max_distance // 2 + 1`` segments, a matching pair has a segment that differs by at most one bit,
    so both sides share a variant of that segment with one bit masked out. If more than ``skew_threshold`` fingerprints
    share a segment value, they are excluded from the index to bound its bucket sizes. They still probe the index, and
    are matched with each other by an exact search whose per-fingerprint cost does not depend on how many there are.
    """
    n_segments = max_distance // 2 + 1
    segments = [
        range(start, end)
        for start, end in pairwise(
            BITS * i // n_segments for i in range(n_segments + 1)
        )
    ]
    masks = _long_array_literal([_bit_mask(segment) for segment in segments])
    segment_keys = fingerprints.select("fingerprint", F.explode(masks).alias("mask"))
    segment_keys = segment_keys.withColumn("part", F.expr("fingerprint & mask"))
    hot_keys = (
        segment_keys.groupBy("mask", "part")
        .count()
        .filter(F.col("count") > skew_threshold)
        .drop("count")
    )
    skewed = materialize(
        skew_join(segment_keys, hot_keys, ["mask", "part"], "left_semi")
        .select("fingerprint")
        .distinct()
    )
    if skewed.isEmpty():
        return _variant_join(fingerprints, fingerprints, segments, max_distance)
    pairs = _variant_join(
        fingerprints,
        fingerprints.join(skewed, "fingerprint", "left_anti"),
        segments,
        max_distance,
    )
    return pairs.unionByName(_midpoint_join(skewed, max_distance))


def _variant_join(
    probe_df: DataFrame, index_df: DataFrame, segments: list[range], max_distance: int
) -> DataFrame:
    masks = _long_array_literal(
        [
            _bit_mask(set(segment) - {wildcard})
            for segment in segments
            for wildcard in segment
        ]
    )

    def explode_variants(fingerprints: DataFrame, alias: str) -> DataFrame:
        masked = fingerprints.select(
            "fingerprint", F.posexplode(masks).alias("wildcard", "mask")
        )
        return masked.selectExpr(
            "wildcard", "fingerprint & mask AS variant", f"fingerprint AS {alias}"
        )

    # Force a sort-merge join, or Spark may broadcast a side based on its size estimate from before the 64x explode.
    candidates = explode_variants(probe_df, "source").join(
        explode_variants(index_df, "target").hint("merge"), ["wildcard", "variant"]
    )
    diff_bits = F.expr("source ^ target")
    # Identical segments match on every wildcard position; keep only the first to limit duplicates.
    is_first_match = F.col("wildcard").isin([segment[0] for segment in segments]) | (
        F.getbit(diff_bits, "wildcard") == 1
    )
    return candidates.filter(
        is_first_match & F.bit_count(diff_bits).between(1, max_distance)
    ).select("source", "target")


def _midpoint_join(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Find similar pairs with a meet-in-the-middle join. The size of a Hamming ball bounds the rows per join key."""

    def explode_hamming_ball(radius: int, alias: str) -> DataFrame:
        flip_masks = [
            _bit_mask(bits)
            for distance in range(radius + 1)
            for bits in combinations(range(BITS), distance)
        ]
        exploded = fingerprints.select(
            "fingerprint", F.explode(_long_array_literal(flip_masks)).alias("flip")
        )
        return exploded.selectExpr(
            "fingerprint ^ flip AS point", f"fingerprint AS {alias}"
        )

    half = max_distance // 2
    pairs = explode_hamming_ball(max_distance - half, "source").join(
        explode_hamming_ball(half, "target").hint("merge"), "point"
    )
    return pairs.filter("source < target").select("source", "target")


def _bit_mask(bits: range | set[int] | tuple[int, ...]) -> int:
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)


def _long_array_literal(values: list[int]) -> Column:
    return F.from_json(F.lit(json.dumps(values)), "ARRAY<BIGINT>")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    hashes, offsets = _hash_shingles(texts, shingle_words)
    # A 256-bin histogram per byte is much cheaper than unpacking every hash into bits.
    bin_offsets = offsets_to_parent_indices(offsets).astype(np.int64) * 256
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    )
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > np.diff(offsets)[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    words, word_offsets = split_words(pc.ascii_lower(texts))
    joined = pc.binary_join(
        to_list_array(words.cast(pa.binary()), word_offsets[[0, -1]]), b" "
    )[0].as_py()
    starts = sizes_to_offsets(pc.binary_length(words).to_numpy() + 1)
    n_words = np.diff(word_offsets)
    offsets = sizes_to_offsets(np.maximum(n_words - shingle_words + 1, n_words > 0))
    text_indices = offsets_to_parent_indices(offsets)
    first_words = np.arange(offsets[-1]) + (word_offsets - offsets)[text_indices]
    ends = starts[first_words + np.minimum(n_words, shingle_words)[text_indices]] - 1
    shingles = (
        joined[start:end]
        for start, end in zip(
            memoryview(starts[first_words]), memoryview(ends), strict=True
        )
    )
    return (
        np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", offsets[-1]
        ),
        offsets,
    )
