"""Extract a web page's main text as the maximum-sum token span, where words score positively and tags negatively."""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.batches import map_slices
from fleetlens.llm.documents import null_to_empty, with_struct_fields
from fleetlens.llm.furniture import PRIOR_FACTORS, Layout, fit_factors
from fleetlens.llm.html_tokens import Element, Token
from fleetlens.sources.scratch import materialize, release_materialized

# Maximum number of element kinds, most frequent first, collected to the driver to fit the boilerplate factors.
ELEMENT_KINDS = 50_000
# Prior probability that a tag outside an article is part of the main text. Unlisted tags default to 0.3.
_TAG_PRIORS = {
    **dict.fromkeys(
        "p br b i u em strong code sub sup span blockquote pre h1 h2 h3 h4 h5 h6".split(),
        0.95,
    ),
    **dict.fromkeys("div section other".split(), 0.03),
    **dict.fromkeys("body main article".split(), 1e-9),
    "furniture": 0.1,
}
_PRIOR_PSEUDOCOUNT = 5


@dataclass(frozen=True)
class FeatureCounts:
    """Occurrence counts of a feature ``inside`` and ``outside`` the main text of labelled pages.

    ``words_delimited`` is the total word count of the main texts that this kind of tag directly precedes or follows.
    """

    inside: int = 0
    outside: int = 0
    words_delimited: int = 0


class _LabelledPage(NamedTuple):
    layout: Layout
    content: range
    insets: list[int] | None


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Add ``content_start`` and ``content_end``: the span of ``html`` inside the ``article`` with the most words.

    Both columns are null for pages without an ``article`` element.
    """
    return with_struct_fields(
        pages,
        map_slices(
            _find_article_spans,
            "content_start INT, content_end INT",
            null_to_empty("html"),
        ),
    )


def learn_weights(
    labelled_pages: DataFrame, max_element_kinds: int = ELEMENT_KINDS
) -> dict[str, float]:
    """Learn token weights and boilerplate factors from pages labelled with ``content_start`` and ``content_end``.

    The optional ``insets`` column holds the offsets of boilerplate elements inside that span. Where it is null,
    elements inside the span that look like boilerplate are excluded from training.
    """
    insets = (
        F.col("insets")
        if "insets" in labelled_pages.columns
        else F.lit(None).cast("ARRAY<INT>")
    )
    spans = labelled_pages.select(
        null_to_empty("html").alias("html"),
        "content_start",
        "content_end",
        insets.alias("insets"),
    )
    spans = materialize(spans.dropna(subset=["content_start", "content_end"]))

    elements_by_traits = spans.mapInArrow(
        _label_elements, "traits ARRAY<STRING>, holds_text BOOLEAN"
    ).groupBy("traits")
    label_counts = elements_by_traits.agg(
        F.expr("count_if(holds_text) holding"),
        F.expr("count_if(NOT holds_text) lacking"),
    )
    factors = fit_factors(
        label_counts.orderBy(F.expr("holding + lacking").desc(), "traits").take(
            max_element_kinds
        )
    )

    # Safe to collect: features combine known tag names and contexts, so there are at most a few hundred.
    count_features = partial(_count_features, factors=PRIOR_FACTORS | factors)
    partial_counts = spans.mapInArrow(
        count_features, "feature STRING, kind STRING, count BIGINT"
    )
    counts_by_feature: dict[str, dict[str, int]] = {}
    for feature, kind, count in (
        partial_counts.groupBy("feature", "kind").agg(F.sum("count")).collect()
    ):
        counts_by_feature.setdefault(feature, {})[kind] = count
    release_materialized(spans)
    return factors | {
        feature: _weight(feature, FeatureCounts(**counts))
        for feature, counts in counts_by_feature.items()
    }


def extract_main_text(pages: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Add the main ``text`` extracted from ``html``, and its length ``n_chars``, to every row of ``pages``.

    A likely boilerplate element, such as an advert between paragraphs, is scored as a single tag and yields no text.
    Character references are decoded, and whitespace within and between blocks is collapsed to one space. Ties go to
    the earliest span. Null, empty and boilerplate-only HTML produce an empty string. Unseen features get a default
    weight.
    """
    extract = partial(_extract_main_text_batch, weights={**PRIOR_FACTORS, **weights})
    extracted = pages.withColumn(
        "text", map_slices(extract, "STRING", null_to_empty("html"))
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def find_max_subarray(scores: Sequence[float]) -> slice:
    """Return the first, shortest maximum-sum slice (Kadane's algorithm), or an empty one if no score is positive."""
    best_slice = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for position, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = position, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_slice = slice(start, position + 1)
            best_sum = running_sum
    return best_slice


def _extract_features(
    layout: Layout, factors: Mapping[str, float]
) -> Iterator[tuple[Token, str]]:
    """Yield each scored token with its kind and context. Tags directly after a headline get their own context."""
    boilerplate = layout.furniture(factors)
    after_headline = False
    for token in layout.tokens:
        if token.element not in boilerplate:
            kind = (
                f"<{token.tag}>" if token.tag else "link" if token.in_link else "word"
            )
            after_headline = token.tag == "/h1" or (after_headline and not token.words)
        elif token.opens and token.element.parent not in boilerplate:
            kind = "<furniture>"
        else:
            continue
        yield token, f"{kind} {'headline' if after_headline else layout.setting_around(token)}"


def _token_size(token: Token) -> int:
    return 1 if token.tag else token.words


def _weight(feature: str, counts: FeatureCounts) -> float:
    """Return P(main text) for a word. For a tag, return its log minus a penalty for the text it usually delimits."""
    kind, context = feature.split()
    is_likely_content = kind == "word" or context in ("article", "headline")
    prior = 0.95 if is_likely_content else _TAG_PRIORS.get(kind.strip("</>"), 0.3)
    total = counts.inside + counts.outside + _PRIOR_PSEUDOCOUNT
    probability = (counts.inside + prior * _PRIOR_PSEUDOCOUNT) / total
    return (
        math.log(probability) - (1 - probability) * counts.words_delimited / total
        if kind.startswith("<")
        else probability
    )


def _extract_main_text_batch(pages: pa.Array, weights: Mapping[str, float]) -> pa.Array:
    texts = []
    get_weight = cache(
        lambda feature: weights.get(feature) or _weight(feature, FeatureCounts())
    )
    for page in pages.to_pylist():
        features = list(_extract_features(Layout(page), weights))
        best_span = features[
            find_max_subarray(
                [
                    get_weight(feature) * _token_size(token)
                    for token, feature in features
                ]
            )
        ]
        texts.append(
            " ".join(
                "".join(
                    " " if token.breaks_line else token.text for token, _ in best_span
                ).split()
            )
        )
    return pa.array(texts, pa.string())


def _find_article_spans(pages: pa.Array) -> pa.Array:
    spans = []
    for layout in map(Layout, pages.to_pylist()):
        boilerplate = layout.furniture(PRIOR_FACTORS)
        end_tags = [
            token
            for token in layout.tokens
            if token.tag == "/article" and token.element.name == "article"
        ]
        end_tags = [token for token in end_tags if token.element not in boilerplate]
        end_tag = max(end_tags, key=lambda token: token.element.words, default=None)
        spans.append(
            (end_tag.element.offset + 1, end_tag.offset) if end_tag else (None, None)
        )
    return pa.array(
        spans, pa.struct({"content_start": pa.int32(), "content_end": pa.int32()})
    )


def _labelled_pages(batch: pa.RecordBatch) -> Iterator[_LabelledPage]:
    for row in zip(*batch.columns, strict=True):
        page, start, end, insets = (value.as_py() for value in row)
        yield _LabelledPage(Layout(page), range(start, end), insets)


def _label_elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if examples := [
            example
            for page in _labelled_pages(batch)
            for example in _element_examples(page)
        ]:
            yield pa.RecordBatch.from_pylist(examples)


def _element_examples(page: _LabelledPage) -> Iterator[dict]:
    """Yield training examples from elements with traits: all that contain main text, and the outermost that do not."""
    layout = page.layout
    inset_offsets = set(page.insets or ())
    suspected_boilerplate = (
        layout.furniture(PRIOR_FACTORS) if page.insets is None else set()
    )
    excluded = set()
    for element in layout.elements:
        if element.offset in inset_offsets or element.parent in excluded:
            excluded.add(element)
    content_elements = {
        token.element
        for token in layout.tokens
        if token.words and token.offset in page.content
    } - excluded
    for element in reversed(layout.elements):
        if element in content_elements:
            content_elements.add(element.parent)

    pruned: set[Element] = set()
    for element in layout.elements:
        if element.parent in pruned or (
            element in suspected_boilerplate and element.offset in page.content
        ):
            pruned.add(element)
        elif traits := layout.traits(element):
            yield {"traits": traits, "holds_text": element in content_elements}
            if element not in content_elements:
                pruned.add(element)


def _count_features(
    batches: Iterator[pa.RecordBatch], factors: Mapping[str, float]
) -> Iterator[pa.RecordBatch]:
    counts: Counter[tuple[str, str]] = Counter()
    for layout, content, _ in (
        page for batch in batches for page in _labelled_pages(batch)
    ):
        tags_before, tags_after, word_count = [], [], 0
        for token, feature in _extract_features(layout, factors):
            counts[
                feature, "inside" if token.offset in content else "outside"
            ] += _token_size(token)
            if token.offset in content:
                word_count += token.words
            elif token.tag:
                (tags_before if token.offset < content.start else tags_after).append(
                    feature
                )
        for feature in tags_before[-1:] + tags_after[:1]:
            counts[feature, "words_delimited"] += word_count
    if counts:
        yield pa.RecordBatch.from_pylist(
            [
                {"feature": f, "kind": kind, "count": n}
                for (f, kind), n in counts.items()
            ]
        )
