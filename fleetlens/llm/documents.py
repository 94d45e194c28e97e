"""Document keys and helpers for joining per-document results back to the input rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE = " \t\n\v\f\r"


def null_to_empty(column: str = "text") -> Column:
    """Cast the column to string and replace nulls with empty strings."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def document_key() -> Column:
    """Build a non-null key that matches only duplicates of a document and sorts by id, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        F.col("doc_id"),
        F.xxhash64(null_to_empty()).alias("text_hash"),
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the id string modulo ``num_folds`` equals ``fold``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def split_on_newlines(text: Column) -> Column:
    """Split text into an array of lines at each line feed."""
    return F.split(text, "\n")


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = "_work"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns."""
    name = temp_column_name(df)
    return _flatten_struct(df.withColumn(name, struct), name)


def left_join_null_safe(df: DataFrame, key: Column, right_df: DataFrame) -> DataFrame:
    """Left join ``right_df`` on ``key`` and add its non-key columns, which are null for unmatched rows.

    The first column of ``right_df`` is its join key and must be unique. Null-safe equality gives the join its own
    shuffles, so adaptive query execution can split skewed keys. The right side grows with the corpus, so it is never
    broadcast; a shuffle hash join avoids sorting the texts.
    """
    left_key = temp_column_name(df)
    right_key, *value_columns = right_df.columns
    keyed = df.withColumn(left_key, key)
    struct_name = temp_column_name(keyed)
    packed = right_df.select(
        F.struct(right_key, F.struct(*value_columns).alias("others")).alias(struct_name)
    )
    joined = keyed.join(
        packed.hint("shuffle_hash"),
        F.col(left_key).eqNullSafe(F.col(struct_name)[right_key]),
        "left",
    )
    return _flatten_struct(
        joined.drop(left_key).withColumn(struct_name, F.col(struct_name)["others"]),
        struct_name,
    )


def select_documents(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per ``document`` key in ``selected_keys``, deduplicating deterministically."""
    keyed = docs.select(document_key().alias("document"), F.struct("*").alias("row"))
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    deduplicated = keyed.groupBy("document").agg(
        F.min_by("row", tiebreaker).alias("row")
    )
    return deduplicated.join(
        selected_keys.select("document"), "document", "left_semi"
    ).select("row.*")


def remove_lines(docs: DataFrame, positions: Column) -> DataFrame:
    """Remove the lines at the zero-based ``positions`` from ``text``. Texts with no lines to remove are unchanged."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions
        )
        return F.array_join(
            F.transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    # Binding the lines to a lambda argument splits the text only once, and not at all if the column is pruned.
    filtered_text = F.transform(
        F.array(split_on_newlines(F.col("text"))), join_remaining_lines
    )[0]
    return docs.withColumn(
        "text", F.when(F.size(positions) > 0, filtered_text).otherwise(F.col("text"))
    )


def _flatten_struct(df: DataFrame, name: str) -> DataFrame:
    return df.withColumns(
        {field: F.col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)
