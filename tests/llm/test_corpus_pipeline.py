import inspect

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetlens.llm import queries
from fleetlens.llm.queries import read_input
from tests.llm.support import (
    LONG_TEXT,
    documents,
    edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import bag

QUERIES = [
    function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if name != "read_input"
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
]


def run_stages(spark, docs, output_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(output_dir)).write.parquet(f"{output_dir}/{name}")
        results[name] = docs = spark.read.parquet(f"{output_dir}/{name}")
    return results


def test_each_stage_takes_effect(spark, tiny_dir, tmp_path):
    sample_df = read_input(spark, tiny_dir, "documents")
    clean_df = sample_df.join(
        read_input(spark, tiny_dir, "labels").filter("quality = 1"), "doc_id"
    ).filter("lang = 'en'")
    words = clean_df.orderBy(F.desc("n_chars")).first().text.split()[::-1]
    first_line = " ".join(words[:300])
    second_line = " ".join(words[300:400])
    # Synthetic documents, each targeting one stage.
    synthetic_rows = [
        (1000, first_line),
        (1001, "too short"),
        (
            1002,
            " ".join(
                chr(0x430 + i % 32) + chr(0x430 + i // 32) + "ов" for i in range(90)
            ),
        ),
        (1003, f"{first_line}!\n{second_line}"),
        (1004, first_line.upper()),
    ]
    docs = sample_df.unionByName(
        documents(spark, synthetic_rows).withColumn("lang", F.lit(None)),
        allowMissingColumns=True,
    )
    *filtered_dfs, packed_df = run_stages(spark, docs, tmp_path).values()

    retained = [
        dict(result.filter("doc_id >= 1000").select("doc_id", "text").collect())
        for result in filtered_dfs
    ]
    assert list(map(sorted, retained)) == [
        [1000, 1002, 1003, 1004],
        [1000, 1003, 1004],
        [1000, 1003, 1004],
        [1000, 1003],
    ]
    assert retained[3] == {1000: first_line, 1003: second_line}
    for result in filtered_dfs:
        assert (
            result.dtypes == sample_df.dtypes
            and result.filter("NOT n_chars <=> length(text)").isEmpty()
        )
    assert bag(packed_df.filter("start = 0").select("doc_id")) == bag(
        filtered_dfs[-1].select("doc_id")
    )
    assert min(len(row.text.split()) for row in filtered_dfs[-1].collect()) >= 20
    assert clean_df.join(filtered_dfs[1], "doc_id").count() >= 0.95 * clean_df.count()


def test_handles_edge_cases_and_preserves_extra_columns(spark, tmp_path):
    docs = with_conflicting_columns(
        documents(spark, edge_case_rows()),
        "kept",
        "score",
        "rejected",
        "n_words",
        "near_lines",
    )
    *filtered_dfs, packed_df = run_stages(spark, docs, tmp_path).values()
    for result in filtered_dfs:
        assert result.columns == docs.columns
        assert {value for row in result.collect() for value in row[4:]} == {"extra"}
    # The duplicate with a null ID is dropped because all of its lines are removed.
    expected = [(14, LONG_TEXT), (15, prose(1)), (15, prose(2)), (None, prose(3))]
    assert bag(filtered_dfs[-1].select("doc_id", "text")) == bag(expected)
    assert bag(packed_df.filter("start = 0").select("doc_id")) == bag(
        row[:1] for row in expected
    )


def test_line_dedup_drops_short_documents_only_if_lines_were_removed(spark):
    rows = [
        (1, prose(1)),
        (2, f"{prose(1)}\n{prose(2, 19)}"),
        (3, f"{prose(1)}\n{prose(3, 20)}"),
    ]
    rows += [(4, "brief"), (5, None)]
    result = corpus_pipeline.drop_repeated_lines(spark, documents(spark, rows), "")
    assert bag(result.select("doc_id", "text")) == bag(
        [rows[0], (3, prose(3, 20)), *rows[3:]]
    )


def test_removes_near_duplicate_line_with_evenly_spaced_edits(spark):
    # A synthetic line and a near-duplicate with every tenth character replaced.
    line = prose(1).replace("\n", " ")
    near_duplicate = "".join(
        "#" if i % 10 == 9 else char for i, char in enumerate(line)
    )
    result = corpus_pipeline.drop_repeated_lines(
        spark, documents(spark, [(1, line), (2, f"{near_duplicate}\n{prose(2)}")]), ""
    )
    assert bag(result.select("doc_id", "text")) == bag([(1, line), (2, prose(2))])


@pytest.fixture(scope="module")
def empty_dir(spark, tiny_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table in ("documents", "labels", "pages"):
        read_input(spark, tiny_dir, table).limit(0).write.parquet(
            f"{data_dir}/{table}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_input_returns_empty_result(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
