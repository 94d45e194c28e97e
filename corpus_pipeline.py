"""Pipeline that transforms raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last preserve the input columns, including
extra columns of any name, and update ``n_chars`` when the text changes. Texts are never truncated, rows with the same
id and text count as one document, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.byte_tokenizer import ByteTokenizer
from fleetlens.llm.documents import select_documents
from fleetlens.llm.language import fit_language_model, identify_language
from fleetlens.llm.line_dedup import deduplicate_lines
from fleetlens.llm.packing import pack_documents
from fleetlens.llm.quality import QualityLimits, apply_quality_rules
from fleetlens.llm.queries import BYTE_TOKENIZER, read_input, vocabulary_file
from fleetlens.llm.simhash import near_duplicates
from fleetlens.operators.rows import with_expensive_columns
from fleetlens.sources.scratch import materialize_iteration


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and filter out texts that are null, short, repetitive or mostly boilerplate.

    A null source is treated as its own source. Duplicate rows count once and are kept or dropped together.
    """
    return _unwrap_row(apply_quality_rules(_wrap_row(docs, "source")).filter("kept"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the document labels and drop documents it cannot confidently classify.

    Texts that are null or contain no letters are dropped. Null labels are excluded from training. Duplicate rows are
    kept or dropped together.
    """
    return _unwrap_row(
        identify_language(_wrap_row(docs), fit_language_model(docs)).filter(
            "NOT rejected"
        )
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines, keeping the first occurrence by id (nulls last) and position.

    Documents that fall below the minimum word count as a result are dropped. Documents with no removed lines pass
    through unchanged, even if null or empty. Duplicate rows are kept or dropped together.
    """
    deduplicated = deduplicate_lines(_wrap_row(docs, "doc_id"))
    has_enough_words = F.col("text").rlike(
        rf"\A(?:\s*+\S++){{{QualityLimits().min_words}}}"
    )
    is_unchanged = F.size("exact_lines") + F.size("near_lines") == 0
    evaluated = with_expensive_columns(
        deduplicated, {"shortened": F.col("text")}
    ).withColumn("text", F.col("shortened"))
    return _unwrap_row(evaluated.filter(is_unchanged | has_enough_words))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash, keeping one row of the lowest-id document in each near-duplicate cluster.

    Null and empty texts form one cluster. Ties between different texts with the same id are broken deterministically.
    """
    return select_documents(
        docs, near_duplicates(docs, shingle_words=3, max_distance=2).filter("kept")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 1,024-token sequences, returning each chunk's placement and token ids.

    A null or empty text encodes to just the end-of-document id. Duplicate rows are packed once, and ties in curve
    order are broken by id.
    """
    return pack_documents(docs, ByteTokenizer.load(vocabulary_file(BYTE_TOKENIZER)))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_input(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_iteration(docs, stage(spark, docs, sf_dir))
    return docs


def _wrap_row(docs: DataFrame, *required_columns: str) -> DataFrame:
    """Select ``text`` and ``required_columns``, nesting the original row in a struct to avoid name collisions."""
    return docs.select(
        "text",
        *required_columns,
        F.struct("*").withField("text", F.lit("")).alias("row"),
    )


def _unwrap_row(wrapped: DataFrame) -> DataFrame:
    row = F.col("row").withField("text", F.col("text"))
    docs = wrapped.select(row.alias("row")).select("row.*")
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )
