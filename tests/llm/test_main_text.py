import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlens.llm.html_tokens import tokenize_html
from fleetlens.llm.main_text import (
    find_max_subarray,
    extract_main_text,
    label_by_markup,
    learn_weights,
)
from fleetlens.llm.page_training import generate_synthetic_page, build_training_pages
from fleetlens.llm.queries import page_main_texts, read_input
from tests.llm.support import LONG_TEXT, assert_ignores_conflicting_columns, prose

# All pages here are synthetic, and some are intentionally malformed.
FIRST, SECOND, CHATTER, BLURB = (
    prose(seed, words, per_line=words) for seed, words in enumerate([70, 50, 150, 9])
)
LINKS = "<ul>" + "<li><a href='/x?a>b'>more news</a>" * 8 + "</ul>"
STORY = (
    f"<h1>Big news</h1>\n<p>{FIRST}</p><div class='ad-slot'><p>{BLURB}</div><p>{SECOND}"
)
LAYOUTS = {
    "elements": f"""<header>{BLURB}<nav>{LINKS}</nav></header><main><article>{STORY}<footer>{BLURB}</footer>
        <article>{CHATTER}</article></article><div><p>{BLURB}</div></main>
        <aside>{CHATTER}</aside><form>{BLURB}</form>""",
    "classes": f"""<body class="has-sidebar"><div id=cookie-notice>{CHATTER}</div><div class="top menu">{LINKS}</div>
        <div class="post has-comments">{STORY}</div><div class=comments><p>{CHATTER}</div>
        <div role=contentinfo>{BLURB}""",
    "plain": f"""<div><div>{LINKS}</div></div><div><div>{STORY}</div></div><div>{LINKS}</div>
        <div><div>{BLURB}</div></div>""",
    "table": f"<table><tr><td>{LINKS}</td><td>{STORY}</td></tr><tr><td>{LINKS}</td><td>{BLURB}</td></tr></table>",
    "wrapped in a form": f"<form><nav>{LINKS}</nav><article>{STORY}</article>{BLURB}</form>",
}
PARAGRAPHS = f"<p>{FIRST}</p><p>{SECOND}</p>"
CELLS = "<tr><td>1</td><td></td><td>2</td></tr>" * 40
ARTICLE_WITH_HEADING = f"<h1>Big news</h1>{PARAGRAPHS}"
# Pages with misleading classes and structure. The markers « and » delimit the expected main text.
MISLEADING_LAYOUTS = [
    f"<div class='content-sidebar-wrap'><article>«{PARAGRAPHS}»</article><aside>{CHATTER}</aside></div>",
    f"<div class='content-sidebar-wrap'><div>«{ARTICLE_WITH_HEADING}»</div><div class=sidebar>{CHATTER}</div></div>",
    f"<header><h1>Site</h1></header><div class='content-sidebar-wrap'><article>«{ARTICLE_WITH_HEADING}»</article></div>",
    f"<article class='post comments-open'>«{PARAGRAPHS}»</article><div id=comments><p>{CHATTER}</div>",
    f"<div class='post comments-open'>«{ARTICLE_WITH_HEADING}»</div><ol class='comment-list'><li><article>{CHATTER}</article></ol>",
    f"<article>«{ARTICLE_WITH_HEADING}<section id='social-impact'><h2>Social impact</h2><p>{BLURB}</section>{PARAGRAPHS}»</article>",
    f"<article>«{ARTICLE_WITH_HEADING}<h2 id='related-work'>Related work</h2>{PARAGRAPHS}»<div class=related>{LINKS}</div></article>",
    f"<article>«<h1>Big news</h1><div><div>{PARAGRAPHS}</div></div>»</article>",
    f"<div>{LINKS}</div><div>«<h1>Big news</h1><div><div>{PARAGRAPHS}</div></div>»</div><div><div>{BLURB}</div></div>",
    f"<nav>{LINKS}</nav><article>«{ARTICLE_WITH_HEADING}<ul><li>one</li><li>two</li><li><a href=x>three</a></li></ul>»</article>",
    f"<nav>{LINKS}</nav><article>«{ARTICLE_WITH_HEADING}<table>{CELLS}</table>{PARAGRAPHS}»</article><footer>{BLURB}</footer>",
    f"<div>{LINKS}</div><div class=x1>«{ARTICLE_WITH_HEADING}<table>{CELLS}</table><ol><li>one<li>two</ol>»</div><div>{LINKS}</div>",
    f"<article>«<header><h1>Big news</h1></header><p>{FIRST}»<div class='adSlot'>{BLURB}</div>«<p>{SECOND}</p>»"
    f"<div class='social-share'>{LINKS}</div><section id=comments><h2>Comments</h2><p>{CHATTER}</section></article>",
    f"<aside><article><p>{BLURB}</article></aside><main><article>«{ARTICLE_WITH_HEADING}»</article></main>",
]
EDGE_CASE_PAGES = {
    None: "",
    "": "",
    "<nav>only a menu</nav><article> </article><footer>and a footer</footer>": "",
    f"<div class=ad>{BLURB}</div><article>One</article><footer>{CHATTER}</footer>": "One",
    "just  text,\n1 < 2": "just text, 1 < 2",
    "<P>un<B>broken</b><br/>a&amp;b &lt;i&gt; &#233;&#x1F642;&nbsp;&amp;amp;": "unbroken a&b <i> é🙂 &amp;",
    "<title>no</title><script>a = '</p>'</script><p>yes<!-- <p>no --> <style>p {}</style>too<script>no": "yes too",
    "<p>seen</p><p hidden>no</p><p style='display: none'>no</p><a href='never closed": "seen",
    "<p>big &#" + "9" * 5000 + ";": "big \ufffd",
    "<div>" * 50_000 + "deep": "deep",
    "<p>start " + "<a " * 50_000: "start",
    "<p>" + LONG_TEXT.replace("\n", "<p>"): LONG_TEXT.replace("\n", " "),
}


def pages(spark, sources):
    return spark.createDataFrame(
        [(None, source) for source in sources], "page_id BIGINT, html STRING"
    )


def expected_article_text(source):
    inner_html = re.search("<article>(.*)</article>", source, re.DOTALL)[1]
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())


@pytest.fixture(scope="module")
def weights(spark, small_dir):
    return learn_weights(label_by_markup(read_input(spark, small_dir, "pages")))


@pytest.fixture(scope="module")
def weights_of_many_layouts(spark, tiny_dir):
    return learn_weights(build_training_pages(read_input(spark, tiny_dir, "pages")))


def run_extraction(spark, sources, weights):
    return [
        row.text for row in extract_main_text(pages(spark, sources), weights).collect()
    ]


def test_learned_weights_generalize_to_misleading_layouts(
    spark, weights_of_many_layouts
):
    sources = [re.sub("[«»]", "", source) for source in MISLEADING_LAYOUTS]
    fragments = [
        " ".join(re.findall("«(.*?)»", source)) for source in MISLEADING_LAYOUTS
    ]
    expected = [
        expected_article_text(f"<article>{fragment}</article>")
        for fragment in fragments
    ]
    assert run_extraction(spark, sources, weights_of_many_layouts) == expected
    assert run_extraction(spark, sources, {}) != expected


def test_multi_layout_weights_handle_basic_and_edge_case_pages(
    spark, weights_of_many_layouts
):
    expected = {
        **dict.fromkeys(LAYOUTS.values(), f"Big news {FIRST} {SECOND}"),
        **EDGE_CASE_PAGES,
    }
    assert run_extraction(spark, expected, weights_of_many_layouts) == list(
        expected.values()
    )


def test_word_precision_and_recall_on_held_out_layouts(spark, weights_of_many_layouts):
    vocabulary = [f"w{i}" for i in range(10**6)]
    synthetic_pages = [generate_synthetic_page(vocabulary, seed) for seed in range(300)]
    n_correct = n_extracted = n_expected = 0
    texts = run_extraction(
        spark, [page.html for page in synthetic_pages], weights_of_many_layouts
    )
    for page, text in zip(synthetic_pages, texts, strict=True):
        excluded_elements, words = set(), set()
        for token in tokenize_html(page.html):
            if (
                token.element.offset in page.insets
                or token.element.parent in excluded_elements
            ):
                excluded_elements.add(token.element)
            elif page.content_start <= token.offset < page.content_end:
                words.update(token.text.split())
        n_correct = n_correct + len(words & {*text.split()})
        n_extracted = n_extracted + len({*text.split()})
        n_expected = n_expected + len(words)
    assert n_correct / n_expected > 0.98 and n_correct / n_extracted > 0.98


def test_ties_resolve_to_first_and_shortest_region(spark):
    assert find_max_subarray([1, -1, 2, 0, -5, 2]) == slice(2, 3)
    assert run_extraction(
        spark, ["<article>one two</article><article>three four</article>"], {}
    ) == ["one two"]


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    sums = [
        sum(scores[start:end])
        for start in range(len(scores) + 1)
        for end in range(start, len(scores) + 1)
    ]
    assert sum(scores[find_max_subarray(scores)]) == max(sums)


@given(
    st.lists(st.sampled_from([*'<>/pa=" 1', "nav", "script", "!--", "&#"])).map("".join)
)
def test_tokenizes_arbitrary_markup_in_offset_order(source):
    offsets = [token.offset for token in tokenize_html(source)]
    assert offsets == sorted(offsets)


def test_extracts_article_text_from_sample_pages(spark, small_dir):
    sources = {
        row.page_id: row.html for row in read_input(spark, small_dir, "pages").collect()
    }
    result = page_main_texts(spark, small_dir).collect()
    assert {row.page_id: row.text for row in result} == {
        page_id: expected_article_text(source) for page_id, source in sources.items()
    }
    assert all(row.n_chars == len(row.text) for row in result)


def test_learned_weights_extract_articles_without_semantic_tags(
    spark, tiny_dir, weights
):
    assert all(
        (weight < 0) == feature.startswith("<") for feature, weight in weights.items()
    )
    html_columns = {
        "marked": F.col("html"),
        "html": F.regexp_replace("html", "(</?)(article|nav)>", "$1div>"),
    }
    result = extract_main_text(
        read_input(spark, tiny_dir, "pages").withColumns(html_columns), weights
    ).collect()
    assert [row.text for row in result] == [
        expected_article_text(row.marked) for row in result
    ]


def test_training_labels_affect_extracted_text(spark):
    source = f"<p>{FIRST}</p><blockquote>{BLURB}</blockquote>"
    label_columns = {
        "content_start": F.lit(0),
        "content_end": F.lit(source.index("<blockquote>")),
    }
    learned_weights = learn_weights(
        pages(spark, [source] * 20).withColumns(label_columns)
    )
    texts = [
        extract_main_text(pages(spark, [source]), weights).first().text
        for weights in ({}, learned_weights)
    ]
    assert texts == [f"{FIRST} {BLURB}", FIRST]


@pytest.mark.parametrize("learnt_from", ["nothing", "samples", "themselves"])
def test_removes_boilerplate_from_each_layout(spark, weights, learnt_from):
    pages_df = pages(spark, LAYOUTS.values())
    selected_weights = {
        "nothing": {},
        "samples": weights,
        "themselves": learn_weights(label_by_markup(pages_df)),
    }[learnt_from]
    texts = {
        row.html: row.text
        for row in extract_main_text(pages_df, selected_weights).collect()
    }
    actual = {name: texts[source] for name, source in LAYOUTS.items()}
    assert actual == dict.fromkeys(LAYOUTS, f"Big news {FIRST} {SECOND}")


def test_handles_edge_case_and_duplicate_rows(spark):
    pages_df = pages(spark, [*EDGE_CASE_PAGES, *EDGE_CASE_PAGES])
    result = extract_main_text(
        pages_df, learn_weights(label_by_markup(pages_df))
    ).collect()
    assert [(row.text, row.n_chars) for row in result] == [
        (text, len(text)) for text in EDGE_CASE_PAGES.values()
    ] * 2


def test_ignores_conflicting_columns(spark):
    pages_df = pages(spark, LAYOUTS.values())
    assert_ignores_conflicting_columns(
        lambda df: extract_main_text(df, learn_weights(label_by_markup(df))), pages_df
    )
