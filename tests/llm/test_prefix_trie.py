import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from fleetlens.llm import prefix_trie
from fleetlens.llm.prefix_trie import build_prefix_trie, build_node_report
from fleetlens.llm.turn_pages import PAGE_TURNS, paginate_turns
from tests.llm.support import LONG_TEXT, with_conflicting_columns
from tests.support import bag

# All conversations here are synthetic.
TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def digest(*conv_ids):
    return sha256(",".join(map(str, conv_ids)).encode()).hexdigest()


def reference_trie_report(conversations):
    """Yield the expected trie nodes by brute force for conversations given as tuples of (role, text) turns."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
    parents = [prefix[:-1] for prefix in ids_by_prefix if prefix]
    for prefix, ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(prefix)] == prefix]
        saved_tokens = sum(
            (len(ids_by_prefix[node]) - 1) * len(node[-1][1].encode().split())
            for node in subtree
            if node
        )
        endings_digest = digest(
            *(conv_id for conv_id in ids if conversations[conv_id] == prefix)
        )
        parent_id = ids_by_prefix[prefix[:-1]][0] if prefix else None
        yield ids[0], len(prefix), parent_id, len(ids), parents.count(prefix), len(
            {*subtree} - {*parents}
        ), saved_tokens, endings_digest


def table(spark, conversations):
    rows = [
        (conv_id, 10 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, TURNS_SCHEMA)


def branching_conversations(count):
    rng = random.Random(count)
    shared_prefix = (("system", "be kind"), ("user", "hello there"))
    choices = [("user", "a b"), ("assistant", "a b"), ("user", "c"), ("user", "")]
    return {
        conv_id: shared_prefix * (conv_id % 3 > 0)
        + tuple(rng.choices(choices, [6, 2, 1, 1], k=rng.randint(0, 5)))
        for conv_id in rng.sample(range(-9000, 9000), count)
    }


@pytest.mark.parametrize(
    ("capacity", "page_turns"),
    [(30, PAGE_TURNS), (10**6, PAGE_TURNS), (10**6, 2), (8, 3)],
)
def test_trie_matches_reference_across_capacities_and_page_sizes(
    spark, capacity, page_turns
):
    conversations = branching_conversations(400)
    ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id BIGINT"
    )
    trie = build_prefix_trie(table(spark, conversations), ids_df, capacity, page_turns)
    assert bag(build_node_report(trie)) == bag(reference_trie_report(conversations))
    min_id_by_turns = {
        turns: conv_id for conv_id, turns in sorted(conversations.items(), reverse=True)
    }
    assert bag(trie.endings) == bag(
        (conv_id, min_id_by_turns[turns]) for conv_id, turns in conversations.items()
    )


def test_long_shared_prefix_bursts_directly_into_containers_within_capacity(
    spark, monkeypatch
):
    prefix = tuple(("user", f"step {i}") for i in range(60))
    conversations = {
        conv_id: (*prefix, ("user", str(conv_id % 40)), ("user", str(conv_id)))
        for conv_id in range(80)
    }
    suffix_rows = []
    original_sweep = prefix_trie._swept
    monkeypatch.setattr(
        prefix_trie,
        "_swept",
        lambda df: suffix_rows.extend(df.collect()) or original_sweep(df),
    )
    trie = build_prefix_trie(table(spark, conversations), capacity=4)
    assert bag(build_node_report(trie)) == bag(reference_trie_report(conversations))
    assert {(row.depth, len(row.path)) for row in suffix_rows} == {(61, 2)} and len(
        {row.turn_id for row in suffix_rows}
    ) == 40


def test_growing_conversation_snapshots_require_few_bursts(spark, monkeypatch):
    turns = tuple(("user", f"step {i}") for i in range(64))
    conversations = {-size: turns[:size] for size in range(1, 65)}
    burst_calls = []
    original_burst = prefix_trie._burst
    monkeypatch.setattr(
        prefix_trie,
        "_burst",
        lambda *args: burst_calls.append(args) or original_burst(*args),
    )
    trie = build_prefix_trie(table(spark, conversations), capacity=500)
    assert (
        bag(build_node_report(trie)) == bag(reference_trie_report(conversations))
        and len(burst_calls) == 2
    )


def test_handles_long_conversations_that_diverge_halfway(spark):
    turns_df = spark.range(80_000).selectExpr(
        "id % 2 conv_id", "id turn", "'user' role", "IF(id = 40000, 'b', 'a') text"
    )
    nodes_df = build_prefix_trie(turns_df).nodes
    assert nodes_df.count() == 60_001
    assert nodes_df.filter("depth = 0").select("n_leaves", "saved_tokens").first() == (
        2,
        20_000,
    )


def test_skewed_conversation_is_split_into_pages(spark):
    turns_df = spark.range(180_000).selectExpr(
        "IF(id % 3 = 0, -1, id DIV 6) conv_id", "id turn", "'' role", "'a' text"
    )
    pages_df = (
        paginate_turns(turns_df)
        .filter("conv_id = -1")
        .select("depth", F.size("path"), "goes_on")
    )
    depths = range(0, 60_001, PAGE_TURNS)
    assert bag(pages_df) == bag(
        (depth, min(PAGE_TURNS, 60_001 - depth), depth < depths[-1]) for depth in depths
    )


def test_identical_pages_with_different_prefixes_are_not_merged(spark):
    texts = {
        1: "axyzxy",
        2: "bxyzxy",
        3: "ayxzxy",
        4: "axy",
        5: "axyzxz",
        6: "azxxyy",
        0: "a",
    }
    conversations = {
        conv_id: tuple(("user", letter) for letter in text)
        for conv_id, text in texts.items()
    }
    trie = build_prefix_trie(table(spark, conversations), page_turns=2)
    assert bag(build_node_report(trie)) == bag(reference_trie_report(conversations))


def test_duplicate_conversations_share_one_suffix(spark):
    turns_df = spark.range(-5000, 25_000).selectExpr(
        "id AS conv_id", "0 AS turn", "'user' AS role", "'hi you' AS text"
    )
    assert bag(build_node_report(build_prefix_trie(turns_df, capacity=1))) == bag(
        [
            (-5000, 0, None, 30_000, 1, 1, 59_998, digest()),
            (-5000, 1, -5000, 30_000, 0, 1, 59_998, digest(*range(-5000, 25_000))),
        ]
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, 5, "user", LONG_TEXT),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 1, "user", LONG_TEXT),
    ]
    rows += [
        (3, 0, "a:", "b"),
        (3, 0, "a:", "b"),
        (4, 0, "a", ":b"),
        (None, 0, "user", "nobody's"),
    ]
    turns_df = with_conflicting_columns(
        spark.createDataFrame(rows, TURNS_SCHEMA),
        "depth",
        "path",
        "n_convs",
        "placed",
        "step",
    )
    long_turns = (("", ""), ("user", LONG_TEXT))
    expected = {1: long_turns, 2: long_turns, 3: (("a:", "b"),) * 2, 4: (("a", ":b"),)}
    assert bag(build_node_report(build_prefix_trie(turns_df, turns_df))) == bag(
        reference_trie_report(expected)
    )


def test_tied_turns_are_ordered_consistently_across_conversations(spark):
    rows = [
        (1, 0, "user", "x"),
        (1, 0, "user", "y"),
        (2, 7, "user", "y"),
        (2, 7, "user", "x"),
    ]
    nodes_df = build_prefix_trie(spark.createDataFrame(rows, TURNS_SCHEMA)).nodes
    assert bag(nodes_df.select("depth", "n_convs", F.length("turn_id"))) == bag(
        [(0, 2, 0), (1, 2, 16), (2, 2, 16)]
    )


def test_empty_input_has_no_root_node(spark):
    assert (
        build_node_report(
            build_prefix_trie(spark.createDataFrame([], TURNS_SCHEMA))
        ).collect()
        == []
    )
