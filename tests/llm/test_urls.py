import math
import re
from collections import Counter
from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlens.llm import queries
from fleetlens.llm.queries import (
    LEXICON_FILES,
    URL_FOLDS,
    URL_RULES,
    read_input,
    url_verdicts,
    vocabulary_file,
)
from fleetlens.llm.url_training import (
    read_lexicon,
    build_topic_examples,
    blend_with_lexicon,
)
from fleetlens.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    count_words,
    filter_urls,
    cross_validate,
    label_by_words,
    likeliest_words,
    segment_hosts,
)
from tests.llm.support import assert_ignores_conflicting_columns

# All URLs here are synthetic.
CASES = {
    "https://Blog.Example.ORG/es/1?x=/y#z": (
        "blog.example.org",
        "/es/1",
        "example.org/es/",
        BLOCK,
    ),
    "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", BLOCK),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
    "x://org/#://com/de/": ("org", "/", "org/", ALLOW),
    "://a.com/de/\nb": ("a.com", "/de/\nb", "com/de/", BLOCK),
    "http://a.com/fr/"
    + "x" * 100_000: ("a.com", "/fr/" + "x" * 100_000, "com/fr/", ALLOW),
    "http://example.org": ("example.org", "", None),
    "http://example.org?/es/": ("example.org", "", None),
    "http://User@É.example.org:80/": ("user@É.example.org:80", "/", None),
    "http://10.0.0.1/": ("10.0.0.1", "/", None),
    "http://" + "ab" * 5000: ("ab" * 5000, "", None),
    "example.org/es/": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
}
UNWANTED_NAMES = """freepoker hotporn onlinebetting bestcasino cheapviagra luckyslots liveroulette topsportsbook
    megajackpot playblackjacknow sexchat xxxvideos eroticstories vipescorts nudephotos dietpills buycialisonline
    steroidsforsale paydayloans buybacklinks freewarez gamekeygen movietorrents cryptocasino""".split()
HARMLESS_NAMES = """essex alphabet sussexlibrary middlesexcollege betterhomes diabetesresearch elizabethgarden tibetnews
    crossroadscafe downloads threadsandneedles caterpillars adulthoodstudies oilspills citylibrary freebooks hotsprings
    onlinelearning bestrecipes cheapflights homeimprovement weatherforecast betatesters roadsafety""".split()


def pages(spark, urls):
    return spark.createDataFrame(
        [(None, url) for url in urls], "page_id BIGINT, url STRING"
    )


def run_url_filter(df, word_counts, rules=URL_RULES):
    return filter_urls(
        df, rules, label_by_words(df, ["casino", "poker", "bra"]), word_counts
    )


@pytest.fixture(scope="module")
def word_counts(spark):
    texts = [
        ("Best casino, free poker! City library; free school of the city.",),
        (None,),
        ("",),
        ("best BEST",),
    ]
    texts += [("https://www.bestcasino.test school-library.test",)]
    return count_words(spark.createDataFrame(texts, "text STRING"))


def test_word_counts_ignore_case_and_punctuation(word_counts):
    singleton_counts = dict.fromkeys("casino poker of the".split(), 1)
    assert dict(word_counts.collect()) == {
        "best": 3,
        "free": 2,
        "city": 2,
        "school": 2,
        "library": 2,
        **singleton_counts,
    }


@given(
    st.text("ab", min_size=1, max_size=7),
    st.dictionaries(st.text("ab", min_size=1, max_size=3), st.integers(1, 50)),
)
def test_segmentation_maximizes_likelihood(name, counts):
    def likelihood(words):
        return math.prod(counts.get(word, 10.0 ** -len(word)) / 1002 for word in words)

    splits = [
        split
        for size in range(len(name))
        for split in combinations(range(1, len(name)), size)
    ]
    max_likelihood = max(
        likelihood([name[start:end] for start, end in pairwise([0, *split, None])])
        for split in splits
    )
    words = likeliest_words(name, counts, 1000)
    assert "".join(words) == name and math.isclose(likelihood(words), max_likelihood)


def test_rules_handle_edge_case_and_duplicate_urls(spark, word_counts):
    result = run_url_filter(pages(spark, [*CASES, *CASES]), word_counts).collect()
    assert len(result) == 2 * len(CASES)
    for row in result:
        assert (row.host, row.path, row.rule, row.verdict)[
            : len(CASES[row.url])
        ] == CASES[row.url]
        assert row.verdict in (ALLOW, BLOCK)


def test_unseen_hosts_are_classified_by_hostname_words(spark, word_counts):
    labeled_names = [
        ("bestcasino", BLOCK),
        ("freepoker", BLOCK),
        ("freepoker", ALLOW),
        ("citylibrary", ALLOW),
    ]
    labeled_names += [
        ("bestschool", ALLOW),
        ("pokercasino", None),
        ("pokercasino", "unsure"),
    ]
    rows = [(f"https://{name}.test/", verdict) for name, verdict in labeled_names]
    examples_df = spark.createDataFrame(rows, ["url", "verdict"])
    unseen_df = pages(
        spark, ["https://pokercasino.test/", "https://theschoollibrary.test/"]
    )
    result_df = filter_urls(unseen_df, [], examples_df, word_counts)
    assert [
        (row.host_words, row.verdict) for row in result_df.orderBy("host").collect()
    ] == [
        (["poker", "casino", "test"], BLOCK),
        (["the", "school", "library", "test"], ALLOW),
    ]


def test_classifier_detects_embedded_words_and_rules_take_precedence(
    spark, word_counts
):
    expected = {
        "best-casino": BLOCK,
        "freecasino": BLOCK,
        "city-school": ALLOW,
        "citylibrary": ALLOW,
        "poker": ALLOW,
    }
    pages_df = pages(spark, [f"https://{name}.test/" for name in expected])
    result = run_url_filter(
        pages_df, word_counts, rules=[UrlRule(ALLOW, "poker.test")]
    ).collect()
    assert {row.host.removesuffix(".test"): row.verdict for row in result} == expected


def test_allows_all_urls_without_rules_or_examples(spark, word_counts):
    pages_df = pages(spark, ["https://a.test/", None])
    result_df = filter_urls(
        pages_df, [], label_by_words(pages_df.limit(0), []), word_counts.limit(0)
    )
    assert [(row.verdict, row.block_score) for row in result_df.collect()] == [
        (ALLOW, 0.5)
    ] * 2


def test_long_hostnames_and_words_are_not_truncated(spark):
    long_word = "pneumonoultramicroscopicsilicovolcanoconiosis" * 2
    words = [("casino", 5), ("ab", 5), (long_word, 1), (long_word[:-1] + "x", 1)]
    counts_df = spark.createDataFrame(words, ["word", "count"])
    hosts_df = spark.createDataFrame(
        [("ab" * 30 + f"casino{long_word}.test",)], ["host"]
    )
    assert segment_hosts(hosts_df, counts_df).first().host_words == ["ab"] * 30 + [
        "casino",
        long_word,
        "test",
    ]


def test_rule_order_breaks_ties_between_equal_length_rules(spark, word_counts):
    rules = [UrlRule(BLOCK, "a.test", "/"), UrlRule(ALLOW, "test", "/xy")]
    df = pages(spark, ["http://a.test/xyz"])
    assert [
        run_url_filter(df, word_counts, order).first().rule
        for order in (rules, rules[::-1])
    ] == ["a.test/", "test/xy"]


@pytest.fixture(scope="module")
def sample_run(spark, small_dir, tmp_path_factory):
    """Return the verdicts for the sample pages and synthetic hosts, plus the identically tokenized training examples."""
    data_dir = tmp_path_factory.mktemp("pages")
    calls = []
    synthetic_df = pages(
        spark,
        [
            f"https://www.{name}.example.net/en/7"
            for name in UNWANTED_NAMES + HARMLESS_NAMES
        ],
    )
    read_input(spark, small_dir, "pages").unionByName(synthetic_df, True).write.parquet(
        f"{data_dir}/pages.parquet"
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            queries,
            "filter_urls",
            lambda *args: calls.append(args) or filter_urls(*args),
        )
        verdicts_df = url_verdicts(spark, str(data_dir))
    [(_, _, examples_df, counts_df, _)] = calls
    training_df = filter_urls(
        examples_df.withColumnRenamed("verdict", "label"),
        [],
        examples_df.limit(0),
        counts_df,
    )
    return [
        df.withColumn("fold", F.pmod(F.hash("host"), URL_FOLDS)).collect()
        for df in (verdicts_df, training_df)
    ]


def test_held_out_hosts_are_segmented_and_classified(sample_run):
    verdicts, training_rows = sample_run
    by_name = {row.host.split(".")[1]: row for row in verdicts if row.page_id is None}
    assert not {by_name[name].host for name in UNWANTED_NAMES} & {
        row.host for row in training_rows if row.label
    }
    for words in ("free poker", "hot porn", "online betting", "essex", "alphabet"):
        assert by_name[words.replace(" ", "")].host_words == [
            "www",
            *words.split(),
            "example",
            "net",
        ]
    blocked = {name for name, row in by_name.items() if row.verdict == BLOCK}
    assert set(UNWANTED_NAMES[:5]) <= blocked and not blocked & set(HARMLESS_NAMES[:2])
    true_positives = len(blocked & set(UNWANTED_NAMES))
    assert (
        true_positives / len(blocked) >= 0.95
        and true_positives / len(UNWANTED_NAMES) >= 0.95
    )


def test_sample_scores_match_out_of_fold_naive_bayes_reference(sample_run):
    verdicts, training_rows = sample_run
    examples = {
        (row.host, row.path): row for row in training_rows if row.label
    }.values()

    def tokenize(row):
        return [("host", word) for word in row.host_words] + re.findall(
            "[a-z]+|0", re.sub("[0-9]+", "0", row.path)
        )

    for fold in range(URL_FOLDS):
        train_split = [row for row in examples if row.fold != fold]
        by_label = {
            label: [row for row in train_split if row.label == label]
            for label in (BLOCK, ALLOW)
        }
        counts = {
            label: Counter(token for row in rows for token in tokenize(row))
            for label, rows in by_label.items()
        }
        vocabulary = {*counts[ALLOW], *counts[BLOCK]}
        for row in (row for row in verdicts if row.fold == fold):
            joint = {}
            for label, token_counts in counts.items():
                smoothed_total = token_counts.total() + 0.01 * len(vocabulary)
                likelihoods = [
                    (token_counts[token] + 0.01) / smoothed_total
                    for token in tokenize(row)
                    if token in vocabulary
                ]
                joint[label] = (len(by_label[label]) + 1) * math.prod(likelihoods)
            assert row.block_score == pytest.approx(
                joint[BLOCK] / sum(joint.values()), abs=1e-5
            )
    labels = {row.host: row.label for row in examples}
    assert [
        row.host
        for row in verdicts
        if not row.rule and row.verdict != labels.get(row.host, row.verdict)
    ] == []


def test_precision_and_recall_are_measured_on_held_out_hosts(
    spark, tiny_dir, word_counts
):
    lexicon = read_lexicon(list(map(vocabulary_file, LEXICON_FILES)))
    examples_df = build_topic_examples(read_input(spark, tiny_dir, "pages"), lexicon)
    precision, recall = cross_validate(
        examples_df, blend_with_lexicon(word_counts, lexicon)
    ).first()
    assert precision >= 0.98 and recall >= 0.95
    # These hosts share no tokens, so recall is zero unless a host's own label leaks into training.
    unrelated = [
        (f"http://{name}/", verdict)
        for name, verdict in [("casino", BLOCK), ("city", ALLOW), ("the", ALLOW)]
    ]
    assert (
        cross_validate(
            spark.createDataFrame(unrelated, ["url", "verdict"]), word_counts
        )
        .first()
        .recall
        == 0
    )


def test_ignores_conflicting_columns(spark, word_counts):
    pages_df = pages(spark, ["https://a.org/x", "https://b.net/y"])
    assert_ignores_conflicting_columns(
        lambda df: run_url_filter(df, word_counts), pages_df
    )
