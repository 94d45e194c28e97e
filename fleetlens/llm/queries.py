"""Queries that run each operator with its production settings on the full tables in a data directory.

The ``*_SQL`` constants are equivalent DuckDB queries, used as an independent check on small datasets.
"""

import os
import zlib
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.batches import to_binary_array, flatten_lists, map_slices
from fleetlens.llm.byte_tokenizer import ByteTokenizer
from fleetlens.llm.documents import in_fold, null_to_empty
from fleetlens.llm.exact_dedup import exact_duplicates, remove_whitespace
from fleetlens.llm.language import fit_language_model, identify_language
from fleetlens.llm.line_dedup import deduplicate_lines
from fleetlens.llm.main_text import extract_main_text, learn_weights
from fleetlens.llm.packing import pack_documents
from fleetlens.llm.page_training import build_training_pages
from fleetlens.llm.quality import apply_quality_rules
from fleetlens.llm.quality_classifier import fit_quality_model, score_quality
from fleetlens.llm.sentence_pieces import PieceModel, encode_and_decode
from fleetlens.llm.simhash import near_duplicates
from fleetlens.llm.text_statistics import with_statistics
from fleetlens.llm.toxicity import fit_toxicity_model, score_toxicity
from fleetlens.llm.url_training import (
    read_lexicon,
    build_topic_examples,
    blend_with_lexicon,
)
from fleetlens.llm.urls import ALLOW, BLOCK, UrlRule, count_words, filter_urls
from fleetlens.sources.scratch import materialize

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
LEXICON_FILES = (BYTE_TOKENIZER, "word_bpe_49k.json")
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
URL_FOLDS = 5

EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH squeezed AS (
    SELECT DISTINCT doc_id, coalesce(text, '') AS original,
        regexp_replace(original, '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER best_first AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
    row_number() OVER best_first = 1 AS kept, sha256(content) AS text_sha256
FROM squeezed
WINDOW best_first AS (PARTITION BY content ORDER BY length(original) DESC, doc_id NULLS LAST)
"""


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table from Parquet: ``documents``, ``labels``, ``pages`` or ``conversations``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def vocabulary_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return Path(folder, name)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its removed boilerplate lines, and whether it is kept."""
    return apply_quality_rules(read_input(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "depleted",
        "removed_lines",
        "n_removed_words",
    )


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines within one edit per ten characters of an earlier line; return each text and the dropped positions."""
    deduplicated = deduplicate_lines(read_input(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "text", "exact_lines", "near_lines")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter are ``held_out`` from training to measure accuracy."""
    docs = read_input(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(4, 2)
    )
    predictions = identify_language(
        docs, fit_language_model(docs.filter(~F.col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def piece_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its SentencePiece ids and decoded text."""
    model = PieceModel.load(vocabulary_file(PIECE_MODEL, tokenizer_dir))
    return encode_and_decode(read_input(spark, data_dir, "documents"), model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("ARRAY<STRING>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences; return each chunk's position and a checksum of its token ids."""
    tokenizer = ByteTokenizer.load(vocabulary_file(BYTE_TOKENIZER, tokenizer_dir))
    checksum = map_slices(_checksums, "BIGINT", F.col("ids")).alias("ids_crc32")
    chunks = pack_documents(read_input(spark, data_dir, "documents"), tokenizer)
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A fifth are ``held_out`` from training to measure accuracy."""
    docs = read_input(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    model = fit_toxicity_model(
        docs, read_input(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the quality classifier. A fifth are ``held_out`` from training to measure accuracy."""
    stats_df = materialize(
        with_statistics(read_input(spark, data_dir, "documents")).select(
            "doc_id", "statistics"
        )
    )
    held_out = in_fold(5, 0)
    model = fit_quality_model(
        stats_df, read_input(spark, data_dir, "labels").filter(~held_out)
    )
    return score_quality(stats_df, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to its similarity to other, unwanted hosts.

    Hostnames are segmented into words from the pages themselves and from two tokenizer vocabularies.
    """
    pages = read_input(spark, data_dir, "pages")
    lexicon = read_lexicon(
        [vocabulary_file(name, tokenizer_dir) for name in LEXICON_FILES]
    )
    texts = pages.select(
        F.concat_ws(" ", "url", F.regexp_replace("html", "<[^<>]*>", " ")).alias("text")
    )
    word_counts = blend_with_lexicon(count_words(texts), lexicon)
    classified = filter_urls(
        pages, URL_RULES, build_topic_examples(pages, lexicon), word_counts, URL_FOLDS
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "host_words", "block_score"
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by SimHash of three-word shingles, linking those within Hamming distance 2."""
    groups = near_duplicates(
        read_input(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
        "kept",
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and mark the longest document in each group as kept."""
    docs = read_input(spark, data_dir, "documents")
    groups = exact_duplicates(
        docs,
        content=remove_whitespace(null_to_empty()),
        precedence=-F.length(null_to_empty()),
    )
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.col("content_sha256").alias("text_sha256"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights trained on sampled pages in original and alternative layouts."""
    pages = read_input(spark, data_dir, "pages")
    return extract_main_text(pages, learn_weights(build_training_pages(pages))).select(
        "page_id", "url", "text", "n_chars"
    )


def _checksums(id_lists: pa.Array) -> pa.Array:
    ids, offsets = flatten_lists(id_lists)
    return pa.array(
        map(
            zlib.crc32,
            to_binary_array(ids.to_numpy().astype("<u4"), offsets).to_pylist(),
        ),
        pa.int64(),
    )
