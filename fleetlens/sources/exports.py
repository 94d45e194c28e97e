"""Readers for JSON exports from the code hosting platform."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from fleetlens.functions.blobs import as_text, decoded_bytes
from fleetlens.sources.schemas import SCHEMAS

JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]['Z']",
    "allowSingleQuotes": "false",
}
LISTING_PAGE_SCHEMA = "ARRAY<STRUCT<name: STRING, archived: BOOLEAN, default_branch: STRING, pushed_at: TIMESTAMP_NTZ>>"


def pull_request_scan(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read search results from JSON Lines and return ``pull_requests`` rows and the raw malformed lines."""
    schema = StructType.fromDDL(SCHEMAS["pull_requests"])
    export_fields = [
        StructField("user", field.dataType) if field.name == "author" else field
        for field in schema
    ]
    valid_df, malformed_df = _read_json_lines(
        spark, path, StructType(export_fields), required=["id", "updated_at"]
    )
    return valid_df.withColumnRenamed("user", "author"), malformed_df


def repo_file_scan(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read fetched files from JSON Lines and return ``repo_files`` rows and the raw malformed lines.

    The decoded content is added as ``data`` (bytes) and ``text``. Both are null if the base64 is invalid.
    """
    schema = StructType.fromDDL(SCHEMAS["repo_files"])
    valid_df, malformed_df = _read_json_lines(
        spark, path, schema, required=["repo", "path", "sha"]
    )
    return (
        valid_df.withColumn("data", decoded_bytes("content")).withColumn(
            "text", as_text(F.col("data"))
        ),
        malformed_df,
    )


def read_repo_listing(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of listing pages (one JSON array each) into ``repos`` rows, deduplicated by repository.

    An unreadable page raises an error, since a partial listing would make the sync silently skip repositories.
    """
    files_df = (
        spark.read.format("binaryFile")
        .options(ignoreCorruptFiles=False, ignoreMissingFiles=False)
        .load(path)
    )
    # Spark lists empty files but returns no rows for them. Fetch only the file count from the JVM, not the paths.
    if files_df.select("length").filter("length > 0").count() != len(
        files_df._jdf.inputFiles()
    ):
        raise ValueError(f"the listing in {path} has an empty page")
    entries = F.from_json(
        F.col("content").cast("string"),
        LISTING_PAGE_SCHEMA,
        {**JSON_OPTIONS, "mode": "FAILFAST"},
    )
    is_valid_page = F.forall("entries", lambda entry: entry["name"].isNotNull())
    error_expr = F.raise_error(F.concat(F.lit("unreadable listing page "), "path"))
    pages_df = files_df.select("path", entries.alias("entries"))
    repos_df = pages_df.select(
        F.inline(F.when(is_valid_page, F.col("entries")).otherwise(error_expr))
    )
    return repos_df.withColumnRenamed("name", "repo").dropDuplicates(["repo"])


def import_exports(spark: SparkSession, export_dir: str, data_dir: str) -> None:
    """Import an export's ``pull_requests``, ``repos`` and ``repo_files`` directories as input tables in ``data_dir``.

    The tables must not exist yet. Malformed lines are quarantined as text in ``data_dir/damaged``.
    """
    read_repo_listing(spark, f"{export_dir}/repos").write.parquet(
        f"{data_dir}/repos.parquet"
    )
    for table, scan in {
        "pull_requests": pull_request_scan,
        "repo_files": repo_file_scan,
    }.items():
        valid_df, malformed_df = scan(spark, f"{export_dir}/{table}")
        valid_df.select(StructType.fromDDL(SCHEMAS[table]).names).write.parquet(
            f"{data_dir}/{table}.parquet"
        )
        malformed_df.write.text(f"{data_dir}/damaged/{table}")


def _read_json_lines(
    spark: SparkSession, path: str, schema: StructType, required: list[str]
) -> tuple[DataFrame, DataFrame]:
    # Read lines as text and parse them against the full schema, so that downstream column pruning does not
    # affect which records are considered malformed.
    parse_schema = StructType([*schema]).add("_unparsed", "string")
    record = F.from_json(
        "line", parse_schema, {**JSON_OPTIONS, "columnNameOfCorruptRecord": "_unparsed"}
    )
    parsed_df = (
        spark.read.text(path)
        .toDF("line")
        .filter("trim(line) != ''")
        .select("line", F.inline(F.array(record)))
    )
    is_valid = " AND ".join(
        ["_unparsed IS NULL", *(f"{name} IS NOT NULL" for name in required)]
    )
    return parsed_df.filter(is_valid).select(schema.names), parsed_df.filter(
        f"NOT ({is_valid})"
    ).select("line")
