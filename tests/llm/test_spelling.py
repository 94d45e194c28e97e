import random
from collections import Counter
from os.path import commonprefix

import pytest

from fleetlens.llm.spelling import VariantLimits, group_variants, word_occurrences
from fleetlens.llm.trie_nodes import find_shared_paths
from tests.llm.support import documents, edge_case_rows, with_conflicting_columns
from tests.support import bag

# All words here are synthetic or intentionally misspelled.


def one_edit_apart(first, second):
    prefix_len = len(commonprefix([first, second]))
    suffix_pairs = [
        (first[prefix_len + i :], second[prefix_len + j :])
        for i, j in ((1, 1), (1, 0), (0, 1))
    ]
    return first != second and any(left == right for left, right in suffix_pairs)


def reference_variants(counts, limits=VariantLimits()):
    words = {
        word: n
        for word, n in counts.items()
        if len(word) >= limits.min_length and n >= limits.min_count
    }
    neighbors = {
        word: [other for other in words if one_edit_apart(word, other)]
        for word in words
    }
    top_neighbor = {
        word: min(others, key=lambda other: (-words[other], other))
        for word, others in neighbors.items()
        if others
    }
    forms = {
        word: form
        for word, form in top_neighbor.items()
        if words[form] >= limits.dominance * words[word]
    }
    for word, n in words.items():
        root = word
        while root in forms:
            root = forms[root]
        yield word, forms.get(word), root, n, len(neighbors[word]), words.get(
            forms.get(word)
        )


def make_occurrences_df(spark, counts):
    counts_df = spark.createDataFrame(list(counts.items()), "word STRING, n INT")
    return counts_df.selectExpr("explode(array_repeat(word, n)) AS word")


def random_similar_word_counts(seed, count):
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("ab￮🙂", [5, 3, 1, 1], k=rng.randint(1, 7)))
        for _ in range(count)
    ]
    return {word: 2 ** rng.randint(0, 6) for word in words}


@pytest.mark.parametrize("shard_words", [7, 4096])
def test_node_ids_are_unique_and_consistent_across_shards(spark, shard_words):
    words = dict(enumerate(random_similar_word_counts(0, 300), start=1))
    paths = dict(
        find_shared_paths(
            spark.createDataFrame(words.items(), "id BIGINT, word STRING"), shard_words
        ).collect()
    )
    nodes = {
        (word[:depth], node)
        for word_id, word in words.items()
        for depth, node in enumerate(paths[word_id])
    }
    assert (
        len(nodes)
        == len({prefix for prefix, _ in nodes})
        == len({node for _, node in nodes})
    )
    for word_id, word in words.items():
        assert len(paths[word_id]) == 1 + max(
            len(commonprefix([word, other])) for other in {*words.values()} - {word}
        )


@pytest.mark.parametrize(
    ("limits", "shard_words"), [(VariantLimits(1, 1, 1.5), 40), (VariantLimits(), 4096)]
)
def test_variants_match_brute_force(spark, limits, shard_words):
    counts = random_similar_word_counts(shard_words, 1500)
    expected = list(reference_variants(counts, limits))
    assert bag(
        group_variants(make_occurrences_df(spark, counts), limits, shard_words)
    ) == bag(expected)
    assert any(form not in (None, root) for _, form, root, *_ in expected)


def test_handles_ties_chains_doubled_letters_and_long_words(spark):
    long_word = "a" * 100_000
    counts = {
        "leter": 3,
        "letter": 6,
        "latter": 12,
        "litter": 12,
        "lettre": 3,
        "lett": 50,
        "better": 2,
        None: 9,
    }
    assert bag(
        group_variants(
            make_occurrences_df(spark, {**counts, long_word: 3, long_word + "a": 6})
        )
    ) == bag(
        [
            ("leter", "letter", "latter", 3, 1, 6),
            ("letter", "latter", "latter", 6, 3, 12),
            ("latter", None, "latter", 12, 2, None),
            ("litter", None, "litter", 12, 2, None),
            ("lettre", None, "lettre", 3, 0, None),
            (long_word, long_word + "a", long_word + "a", 3, 1, 6),
            (long_word + "a", None, long_word + "a", 6, 1, None),
        ]
    )


def test_lowercases_only_ascii_and_counts_duplicate_rows(spark):
    rows = [
        (1, "ÉCOLE d'Été×2 İz"),
        (1, "ÉCOLE d'Été×2 İz"),
        (None, "x"),
        (2, None),
        (3, ""),
    ]
    words = [(1, word) for word in ("École", "d", "Été×", "z")]
    assert bag(word_occurrences(documents(spark, rows))) == bag(
        [*words, *words, (None, "x")]
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs_df = documents(spark, [*edge_case_rows(), (99, "colour " * 6 + "color " * 3)])
    words_df = word_occurrences(with_conflicting_columns(docs_df, "word"))
    result_df = group_variants(
        with_conflicting_columns(words_df, "n", "id", "form", "root", "rank", "path")
    )
    assert bag(result_df) == bag(
        reference_variants(Counter(row.word for row in words_df.collect()))
    )


def test_empty_input_has_no_variants(spark):
    result_df = group_variants(word_occurrences(documents(spark, [])))
    assert (
        result_df.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        and result_df.collect() == []
    )


def test_dominance_must_be_greater_than_one():
    with pytest.raises(ValueError):
        VariantLimits(dominance=1)
