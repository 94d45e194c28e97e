"""Exact duplicates, found with built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.documents import WHITESPACE, document_key, null_to_empty
from fleetlens.operators.rows import skew_join
from fleetlens.sources.scratch import materialize, materialize_iteration

# The bitmap has so many bits for each document in it, in so many rows of 64 at most. A full one lets everything pass.
_BITS_PER_DOCUMENT, _MOST_BITMAP_ROWS = 16, 2**19


def remove_whitespace(text: Column) -> Column:
    """The text with all ASCII white space deleted. Plain replacements are several times faster than one pattern."""
    for character in WHITESPACE:
        text = F.replace(text, F.lit(character))
    return text


def exact_duplicates(
    docs: DataFrame, content: Column | None = None, precedence: Column | None = None
) -> DataFrame:
    """One row per document, saying which document of those with the same ``content`` (by default the text) stays.

    That is the one with the lowest ``precedence``, if given, and then with the smallest id. Null content is empty.
    Repeated rows are one document, which is counted and returned once. The columns are ``document`` (the key that
    ``only_documents`` takes), ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``content_sha256``.

    Documents are grouped by a 128-bit hash. All texts are then read again to pick out those that share their hash, and
    a bitmap of bounded size keeps most others out of that shuffle. Those picked are compared byte for byte, so a
    collision cannot merge different texts. Groups are only ever aggregated, never gathered in one task.
    """
    content = null_to_empty() if content is None else F.coalesce(content, F.lit(""))
    precedence = F.lit(0) if precedence is None else precedence
    contents = docs.select(
        document_key().alias("document"),
        precedence.alias("precedence"),
        content.alias("content"),
    )
    hashes = [
        _content_hash(F.col("content")).alias("hash"),
        F.sha2("content", 256).alias("content_sha256"),
    ]
    hashed = materialize(contents.select("document", *hashes).distinct())

    shared_hashes = hashed.groupBy("hash").count().filter("count > 1").select("hash")
    sharing = materialize(
        skew_join(hashed, shared_hashes, ["hash"], "left_semi").select(
            "document", "hash"
        )
    )
    # The keys grow with the corpus, so they are never broadcast, and are joined in the way that can spill.
    contested = materialize_iteration(
        sharing,
        skew_join(_sifted(contents, sharing), sharing.hint("merge"), ["document"]),
    )
    groups = contested.groupBy("hash", "content").agg(
        F.min(F.struct("precedence", "document")).alias("best")
    )
    members = skew_join(contested, groups, ["hash", "content"]).selectExpr(
        "document", "best.document AS keeper"
    )
    members = materialize_iteration(contested, members.distinct())
    sized = skew_join(members, members.groupBy("keeper").count(), ["keeper"])

    keeper = F.coalesce("keeper", "document")
    return hashed.join(sized, "document", "left").select(
        "document",
        "document.doc_id",
        keeper["doc_id"].alias("keep_id"),
        F.coalesce("count", F.lit(1)).alias("group_size"),
        (keeper == F.col("document")).alias("kept"),
        "content_sha256",
    )


def _sifted(contents: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of all ``wanted`` documents, and of some others by chance, picked without a shuffle."""
    size = min(wanted.count() * _BITS_PER_DOCUMENT // 64 + 1, _MOST_BITMAP_ROWS)
    slot = F.expr(f"pmod(document.text_hash >> 6, {size})")
    bit = F.expr("1L << int(document.text_hash & 63)")
    bitmap = wanted.groupBy(slot.alias("slot")).agg(F.bit_or(bit).alias("bits"))
    is_marked = (slot == F.col("slot")) & (bit.bitwiseAND(F.col("bits")) != 0)
    return contents.join(F.broadcast(bitmap), is_marked, "left_semi")


def _content_hash(content: Column) -> Column:
    return F.unhex(F.md5(content))
