"""Assign trie node ids for a vocabulary that is distributed across many tasks.

The sorted words are split into equal-sized shards, regardless of prefix skew. A prefix that spans two shards is shared
by the last word of one and the first word of the next. Ids are therefore first assigned recursively to the trie of
these boundary words; each shard then reuses those ids and assigns new ones to its remaining nodes.
"""

from itertools import accumulate, pairwise
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.rows import with_global_row_number

ROOT = 0
SHARD_WORDS = 2**14


def find_shared_paths(words: DataFrame, shard_size: int = SHARD_WORDS) -> DataFrame:
    """Return the ``path`` of trie nodes that each word shares with at least one other word.

    Each input ``word`` must be distinct and have a positive ``id``. Element ``d`` of a path is the node id of the
    prefix of ``d`` code points, and different prefixes never share a node id. A path ends where its word diverges from
    all others, so it always contains at least the root.
    """
    if shard_size < 3:
        raise ValueError("a shard needs room for a word between its first and its last")
    n_words, max_length = words.agg(F.count("*"), F.max(F.length("word"))).first()
    ranked = with_global_row_number(
        words.select("id", "word"), ["word"], "rank"
    ).withColumn("rank", F.col("rank") - 1)
    return _with_paths(ranked, n_words, shard_size, (max_length or 0) + 1).select(
        "id", "path"
    )


def _with_paths(
    ranked: DataFrame, n_words: int, shard_size: int, stride: int
) -> DataFrame:
    seed_paths = ranked.withColumn("path", F.array(F.lit(ROOT).cast("long")))
    if n_words > shard_size:
        is_boundary = F.expr(f"rank % {shard_size} IN (0, {shard_size - 1})")
        boundaries = ranked.filter(is_boundary).withColumn(
            "rank", F.expr(f"rank DIV {shard_size} * 2 + least(rank % {shard_size}, 1)")
        )
        boundaries = _with_paths(
            boundaries,
            n_words // shard_size * 2 + min(n_words % shard_size, 1),
            shard_size,
            stride,
        )
        boundaries = boundaries.withColumn(
            "rank", F.expr(f"rank DIV 2 * {shard_size} + rank % 2 * {shard_size - 1}")
        )
        seed_paths = seed_paths.filter(~is_boundary).unionByName(boundaries)
    shards = seed_paths.withColumn("shard", F.expr(f"rank DIV {shard_size}")).groupBy(
        "shard"
    )
    schema = "id BIGINT, word STRING, rank BIGINT, path ARRAY<BIGINT>"
    return shards.applyInArrow(lambda shard: _assign_node_ids(shard, stride), schema)


def _assign_node_ids(shard: pa.Table, stride: int) -> pa.Table:
    """Build a shard's paths, reusing its boundary words' node ids and deriving the rest from depth and first word id."""
    shard = shard.sort_by("rank")
    path = shard["path"][0].as_py()
    last_path = shard["path"][-1].as_py()
    lcp_with_next = [
        *(len(commonprefix(pair)) for pair in pairwise(shard["word"].to_pylist())),
        len(last_path) - 1,
    ]
    lcp_with_last = list(accumulate(reversed(lcp_with_next), min))[::-1]
    paths = []
    for word_id, next_depth, last_depth in zip(
        shard["id"].to_pylist(), lcp_with_next, lcp_with_last, strict=True
    ):
        path += last_path[len(path) : last_depth + 1]
        path += range(word_id * stride + len(path), word_id * stride + next_depth + 1)
        paths.append(path)
        path = path[: next_depth + 1]
    return shard.select(["id", "word", "rank"]).append_column(
        "path", pa.array(paths, pa.list_(pa.int64()))
    )
