"""Classify HTML elements as main content or boilerplate, such as menus, adverts and comments.

Features come from an element's tag name, the words in its classes and id, and its position in the page. Each feature
multiplies the odds of main content by an odds ratio that logistic regression learns from labelled pages. No feature
acts as a hard rule.
"""

import math
import re
from collections import Counter
from collections.abc import Container, Iterator, Mapping, Sequence
from itertools import filterfalse
from operator import attrgetter

import numpy as np

from fleetlens.llm.html_tokens import Element, Token, tokenize_html

# Tag names, ARIA roles and class/id keywords that commonly identify each type of boilerplate.
BOILERPLATE_WORDS = {
    "menu": "nav navigation navbar menu menubar breadcrumb breadcrumbs pagination pager share sharing social",
    "header": "header masthead topbar",
    "footer": "footer foot contentinfo copyright",
    "sidebar": "aside sidebar side complementary related recommended widget",
    "notice": "dialog alert notice cookie cookies consent gdpr popup modal newsletter subscribe",
    "advert": "ad ads advert adverts advertisement advertising banner sponsor sponsored promo",
    "form": "form button search login signup",
    "comments": "comment comments reply replies discussion",
}
# Prior odds ratios. All other features default to 1.
PRIOR_FACTORS = {
    **{
        f"mark {word}": 0.01
        for words in BOILERPLATE_WORDS.values()
        for word in words.split()
    },
    "any element": 10.0,
    "header in article": 100.0,
    "article in article": 0.01,
}
# Classes such as "has-sidebar" or "tag-social" describe associated content, not the element's own role.
_QUALIFIERS = {"has", "with", "no", "tag", "category"}
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# A word must occur in at least this many distinct trait combinations to get its own features.
_MIN_ELEMENT_KINDS = 8
# Cost of dropping main content, relative to passing boilerplate on to the best-region scan.
_LOSS_RATIO = 2.0
_PRIOR_STRENGTH = 0.5
_STEPS = 400
_STEP_SIZE = 0.1
_MOMENTUM = 0.95


class Layout:
    """A parsed page: its ``tokens``, its ``elements`` in document order, and the context inside each (``settings``).

    The context is ``article`` inside an article, otherwise ``prose`` next to paragraphs, ``links`` where link density
    is high, or ``page``. ``frame`` holds the lead article, ``main``, ``body`` and their ancestors, which are never
    classified as boilerplate.
    """

    def __init__(self, page: str) -> None:
        self.tokens = list(tokenize_html(page))
        self.elements = [token.element for token in self.tokens if token.opens]
        self.words = sum(token.words for token in self.tokens)
        first_by_tag = {element.name: element for element in reversed(self.elements)}
        self.holders = {
            name: set(_iter_self_and_ancestors(first_by_tag.get(name)))
            for name in ("h1", "article", "main", "body")
        }
        largest_text_block = max(
            self.elements, key=attrgetter("own_paragraph_words"), default=None
        )
        self.holders["story"] = self.holders["h1"].intersection(
            _iter_self_and_ancestors(largest_text_block)
        )
        articles = [element for element in self.elements if element.name == "article"]
        is_sole_candidate = len(articles) == 1 and "h1" not in first_by_tag
        lead_candidates = [
            article for article in articles if is_sole_candidate or article.has_heading
        ]
        lead_article = max(lead_candidates, key=attrgetter("words"), default=None)
        self.frame = {
            *_iter_self_and_ancestors(lead_article),
            *self.holders["main"],
            *self.holders["body"],
        }

        self.settings: dict[Element, str] = {}
        for element in self.elements:
            context = self.setting_of(element.parent)
            if context == "article" or element.name == (
                "article" if articles else "main"
            ):
                context = "article"
            elif (
                20 * element.own_paragraph_words > element.words
                and element not in self.holders["body"]
            ):
                context = "prose"
            elif context != "prose":
                context = "links" if 2 * element.link_words > element.words else "page"
            self.settings[element] = context

    def setting_of(self, element: Element) -> str:
        """Return the context of the element's direct children."""
        return self.settings.get(element, "page")

    def setting_around(self, token: Token) -> str:
        """Return the context of a token. An element's own start and end tags use its parent's context."""
        is_own_tag = token.opens or token.tag == f"/{token.element.name}"
        return self.setting_of(token.element.parent if is_own_tag else token.element)

    def traits(self, element: Element) -> tuple[str, ...]:
        """Return the inputs for feature extraction, or ``()`` if the element is unmarked, empty or in ``frame``."""
        markers = list(_iter_attribute_markers(element))
        if not markers or not element.words or element in self.frame:
            return ()
        content_flags = [
            name for name, ancestors in self.holders.items() if element in ancestors
        ]
        content_flags += ["links"] * (2 * element.link_words > element.words) + [
            "most"
        ] * (2 * element.words > self.words)
        return (
            self.setting_of(element.parent),
            "+".join(content_flags),
            *sorted(set(markers)),
        )

    def furniture(self, factors: Mapping[str, float]) -> set[Element]:
        """Return the elements that are hidden or classified as boilerplate, including their descendants."""
        boilerplate = set()
        for element in filterfalse(self.frame.__contains__, self.elements):
            if element.parent in boilerplate or _is_hidden(element):
                boilerplate.add(element)
            elif (traits := self.traits(element)) and log_odds(traits, factors) < 0:
                boilerplate.add(element)
        return boilerplate


def log_odds(traits: Sequence[str], factors: Mapping[str, float]) -> float:
    """Return the log-odds that an element with these traits is main content. ``factors`` must include the priors."""
    return sum(
        math.log(factors.get(feature, 1)) for feature in _extract_cues(traits, factors)
    )


def fit_factors(examples: Sequence[tuple[Sequence[str], int, int]]) -> dict[str, float]:
    """Fit an odds ratio per feature from distinct traits and their main content and boilerplate element counts."""
    if not examples:
        return {}
    marker_counts = Counter(
        f"mark {word}"
        for traits, *_ in examples
        for word in {marker.split()[-1] for marker in traits[2:]}
    )
    vocabulary = {
        *PRIOR_FACTORS,
        *(
            feature
            for feature, count in marker_counts.items()
            if count >= _MIN_ELEMENT_KINDS
        ),
    }
    features = [sorted(_extract_cues(traits, vocabulary)) for traits, *_ in examples]
    names, columns = np.unique(
        np.array([feature for row in features for feature in row], object),
        return_inverse=True,
    )
    rows = np.repeat(np.arange(len(features)), list(map(len, features)))
    # Log-scale the counts: one template on a million pages is barely more evidence than on a hundred.
    positives, negatives = np.log2(
        1 + np.array([counts for _, *counts in examples])
    ).T * [[_LOSS_RATIO], [1]]

    priors = np.log([PRIOR_FACTORS.get(name, 1) for name in names])
    weights = priors.copy()
    velocity = np.zeros(len(names))
    squared_gradient_sum = np.full(len(names), 1e-9)
    for _ in range(_STEPS):
        probabilities = (1 + np.tanh(np.bincount(rows, weights[columns]) / 2)) / 2
        gradient = np.bincount(
            columns, (positives - probabilities * (positives + negatives))[rows]
        )
        gradient -= _PRIOR_STRENGTH * (weights - priors)
        squared_gradient_sum += gradient**2
        velocity = _MOMENTUM * velocity + _STEP_SIZE * gradient / np.sqrt(
            squared_gradient_sum
        )
        weights += velocity
    return (
        dict.fromkeys(vocabulary, 1.0)
        | PRIOR_FACTORS
        | dict(zip(names, np.exp(weights).tolist(), strict=True))
    )


def _extract_cues(traits: Sequence[str], vocabulary: Container[str]) -> set[str]:
    """Convert traits to feature names.

    A boilerplate keyword changes the meaning of the other traits, so they get separate features when one is present.
    """
    context, content_flags, *markers = traits
    features = {"any element"}
    other_features = {
        f"holds {content_flags} in {context}",
        *(f"holds {flag}" for flag in content_flags.split("+")),
    }
    for attribute, position, word in map(str.split, markers):
        word_features = {f"mark {word}", f"{position} {word}", f"{word} in {context}"}
        if f"mark {word}" in PRIOR_FACTORS or f"{word} in {context}" in PRIOR_FACTORS:
            features |= {*word_features, f"furniture word {position} in {attribute}"}
        elif f"mark {word}" in vocabulary or attribute == "element":
            other_features |= word_features
        else:
            other_features.add(f"rare {attribute} in {context}")
    return features | (
        {f"{feature} beside a furniture word" for feature in other_features}
        if len(features) > 1
        else other_features
    )


def _iter_attribute_markers(element: Element) -> Iterator[str]:
    """Yield ``"<attribute> <position> <word>"`` markers from the element's tag name, classes, id and role."""
    entries = [
        (key, entry)
        for key in ("class", "id", "role")
        for entry in element.attributes.get(key, "").split()
    ]
    if entries or element.name == "article" or f"mark {element.name}" in PRIOR_FACTORS:
        yield f"element element {element.name if element.name.isalnum() else 'other'}"
    for attribute, entry in entries:
        words = [word.lower() for word in _WORD.findall(entry)]
        if words and _QUALIFIERS.isdisjoint(words):
            yield from (f"{attribute} leading {word}" for word in words[:-1])
            yield f"{attribute} {'last' if len(words) > 1 else 'only'} {words[-1]}"


def _is_hidden(element: Element) -> bool:
    style = element.attributes.get("style", "")
    return (
        "hidden" in element.attributes
        or "display:none" in style.replace(" ", "").lower()
    )


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent
