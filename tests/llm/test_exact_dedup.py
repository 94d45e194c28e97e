from collections import Counter, defaultdict
from hashlib import sha256

import duckdb
from pyspark.sql import functions as F

from fleetlens.llm import exact_dedup
from fleetlens.llm.documents import document_key
from fleetlens.llm.exact_dedup import exact_duplicates
from fleetlens.llm.queries import EXACT_DUPLICATE_GROUPS_SQL, exact_copy_groups
from tests.llm.support import (
    LONG_TEXT,
    assert_ignores_conflicting_columns,
    by_id,
    documents,
    edge_case_rows,
)


def reference_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in {(doc_id, text or "") for doc_id, text in rows}:
        groups[b"".join(text.encode().split())].append((doc_id, text))
    for content, members in groups.items():
        canonical = min(members, key=lambda member: (-len(member[1]), by_id(member)))
        yield from (
            (
                row[0],
                canonical[0],
                len(members),
                row == canonical,
                sha256(content).hexdigest(),
            )
            for row in members
        )


def assert_agrees_with_sql(spark, data_dir, file_pattern):
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW documents AS FROM '{data_dir}/{file_pattern}'")
        expected = connection.execute(EXACT_DUPLICATE_GROUPS_SQL).fetchall()
        rows = connection.sql("SELECT doc_id, text FROM documents").fetchall()
    assert Counter(reference_duplicate_groups(rows)) == Counter(expected)
    assert Counter(
        map(tuple, exact_copy_groups(spark, str(data_dir)).collect())
    ) == Counter(expected)


def test_sample_documents_match_sql_and_python_references(spark, small_dir):
    assert_agrees_with_sql(spark, small_dir, "documents.parquet")


def test_edge_cases_match_sql_and_python_references(spark, tmp_path):
    whitespace_variants = [
        (50, "Twowords"),
        (51, "T w\to\rwords"),
        (52, "T\vw\fo\nwords"),
        (53, "Two\u00a0words"),
    ]
    whitespace_variants += [(54, LONG_TEXT + " ")]
    documents(spark, edge_case_rows() + whitespace_variants).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_agrees_with_sql(spark, tmp_path, "documents.parquet/*.parquet")


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_content_hash", F.length)
    result = exact_duplicates(
        documents(spark, [(4, "aa"), (3, "bb"), (2, "aa"), (1, "cc"), (0, "d")])
    )
    rows = result.orderBy("doc_id").select("keep_id", "group_size", "kept").collect()
    assert list(map(tuple, rows)) == [
        (0, 1, True),
        (1, 1, True),
        (2, 2, True),
        (3, 1, True),
        (2, 2, False),
    ]


def test_bitmap_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = (
        spark.range(20_000)
        .selectExpr("id AS doc_id", "string(id) AS text")
        .select(document_key().alias("document"))
    )
    filtered_df = exact_dedup._sifted(keys_df, keys_df.filter("document.doc_id < 1000"))
    assert (
        filtered_df.filter("document.doc_id < 1000").count() == 1000
        and filtered_df.count() < 2500
    )


def test_saturated_bitmap_does_not_change_result(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_MOST_BITMAP_ROWS", 1)
    result = exact_duplicates(
        documents(spark, [(doc_id, str(doc_id % 700)) for doc_id in range(1000)])
    )
    assert sorted(result.select("doc_id", "keep_id").collect()) == [
        (doc_id, doc_id % 700) for doc_id in range(1000)
    ]


def test_ignores_conflicting_columns(spark):
    assert_ignores_conflicting_columns(
        exact_duplicates, documents(spark, [(1, "a"), (2, "a"), (3, "b")])
    )
