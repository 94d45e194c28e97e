"""Build labelled pages for training main-text weights without manual annotation.

Pages with an ``article`` element can be labelled from their markup, but a crawl may have few distinct templates, and
the markup does not identify boilerplate inside an article. Each page's words are therefore also used to generate
synthetic pages whose main text is known exactly.
"""

import html
import random
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fleetlens.llm.furniture import BOILERPLATE_WORDS
from fleetlens.llm.html_tokens import tokenize_html
from fleetlens.llm.main_text import label_by_markup
from fleetlens.sources.scratch import materialize

# Maximum number of distinct pages sampled for training.
SAMPLE_PAGES = 1500
# Words that templates use in classes and ids for content wrappers, text components, generic containers and states.
_CONTENT_WORDS = "article body content entry main page post story text".split()
_TEXT_WORDS = "block caption code data figure highlight intro lead list note quote section summary table title".split()
_BOX_WORDS = "area bar block bottom box col container inner item left list right row section site top user wrap".split()
_STATE_WORDS = (
    "active allowed closed disabled enabled hidden off on open visible".split()
)
# The semantic HTML element for each kind of boilerplate.
_BOILERPLATE_ELEMENTS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
_LABELLED_PAGE_SCHEMA = pa.schema(
    {
        "html": pa.string(),
        "content_start": pa.int32(),
        "content_end": pa.int32(),
        "insets": pa.list_(pa.int32()),
    }
)


class SyntheticPage(NamedTuple):
    """A generated page with the labels that ``learn_weights`` expects."""

    html: str
    content_start: int
    content_end: int
    insets: list[int]


def build_training_pages(
    pages: DataFrame, sample_size: int = SAMPLE_PAGES
) -> DataFrame:
    """Deterministically sample up to ``sample_size`` distinct pages and generate about as many from their words."""
    hashed_pages = (
        pages.select("html").where("html != ''").withColumn("draw", F.xxhash64("html"))
    )
    sampled_hashes = [
        row.draw
        for row in hashed_pages.select("draw")
        .distinct()
        .orderBy("draw")
        .take(sample_size)
    ] or [0]
    sample = materialize(
        hashed_pages.where(F.col("draw") <= sampled_hashes[-1]).distinct()
    )
    replicated = sample.withColumn(
        "copy",
        F.explode(F.sequence(F.lit(1), F.lit(sample_size // len(sampled_hashes)))),
    )
    synthetic_pages = replicated.select("html", F.xxhash64("draw", "copy")).mapInArrow(
        _generate_synthetic_batches, from_arrow_schema(_LABELLED_PAGE_SCHEMA)
    )
    return synthetic_pages.unionByName(
        label_by_markup(sample.select("html")), allowMissingColumns=True
    )


def generate_synthetic_page(words: list[str], seed: int) -> SyntheticPage:
    """Generate a labelled page with a random layout from the given words."""
    prefix, *content_parts, suffix = _PageGenerator(words, seed).page().split("\0")
    offsets = [len(prefix)]
    for part in content_parts:
        offsets.append(offsets[-1] + len(part))
    return SyntheticPage(
        "".join([prefix, *content_parts, suffix]),
        offsets[0],
        offsets[-1],
        offsets[1:-1],
    )


def _generate_synthetic_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        synthetic_pages = []
        for source, seed in zip(*batch.columns, strict=True):
            text = " ".join(
                token.text for token in tokenize_html(source.as_py())
            ).replace("\0", "")
            synthetic_pages.append(
                generate_synthetic_page(
                    html.escape(text).split() or ["text"], seed.as_py()
                )._asdict()
            )
        yield pa.RecordBatch.from_pylist(synthetic_pages, _LABELLED_PAGE_SCHEMA)


class _PageGenerator:
    """Random page generator. NUL marks both ends of the main text and the start of each boilerplate element in it."""

    def __init__(self, words: list[str], seed: int) -> None:
        self.words = words
        self.random = random.Random(seed)

    def page(self) -> str:
        tag = self.one_of("article", "article", "div", "div", "main", "section")
        body = _render_tag(
            tag, f"\0{self.story(tag == 'article')}\0", self.wrapper_classes()
        )
        for _ in range(self.random.randint(1, 3)):
            before, after = (
                "".join(self.surrounding() for _ in range(self.random.randint(0, 2)))
                for _ in range(2)
            )
            if self.chance(0.1):
                body = _render_tag(
                    "table",
                    _render_tag(
                        "tr",
                        "".join(
                            _render_tag("td", cell) for cell in (before, body, after)
                        ),
                    ),
                )
            else:
                body = _render_tag(
                    "form" if self.chance(0.1) else "div",
                    before + body + after,
                    self.wrapper_classes(),
                )
        return _render_tag("body", self.surrounding() + body + self.surrounding())

    def story(self, is_article: bool) -> str:
        headline = _render_tag(
            "h1",
            self.text(2, 9),
            self.one_of("", f" class='{self.one_of(*_CONTENT_WORDS)}-title'"),
        )
        if self.chance(0.3):
            tag = self.one_of("header", "div")
            classes = f" class='{self.one_of('article', 'entry', 'post')}-header'"
            headline = _render_tag(
                tag, headline, "" if is_article and self.chance(0.5) else classes
            )
        blocks = self.blocks(self.random.randint(1, 5), sections=True)
        for _ in range(self.one_of(0, 0, 1, 2, 3)):
            blocks = _render_tag("div", blocks, self.wrapper_classes())
        if is_article and self.chance(0.1):
            blocks += "\0" + _render_tag("article", self.paragraph())
        return headline * self.chance(0.8) + blocks

    def blocks(self, count: int, sections: bool) -> str:
        builders = (
            [self.paragraph] * 4
            + [self.listing, self.table, self.display, self.inset]
            + [self.section] * sections
        )
        return self.paragraph() + "".join(
            self.one_of(*builders)() for _ in range(count)
        )

    def section(self) -> str:
        """Generate a section whose id comes from its heading, which may mention boilerplate topics such as cookies."""
        heading = [self.rare_word() for _ in range(self.random.randint(1, 2))]
        heading.insert(
            self.one_of(0, 0, 1),
            self.furniture_word() if self.chance(0.7) else self.rare_word(),
        )
        attributes = self.random.sample([f" id='{'-'.join(heading)}'", ""], 2)
        content = _render_tag(
            self.one_of("h2", "h3"), " ".join(heading), attributes[0]
        ) + self.blocks(self.one_of(0, 1, 2), False)
        return _render_tag(
            self.one_of("section", "section", "div"), content, attributes[1]
        )

    def paragraph(self) -> str:
        tag = self.one_of("a", "a", "b", "em", "span", "code")
        phrase = (
            f" {_render_tag(tag, self.text(1, 4), self.text_classes())} "
            if self.chance(0.5)
            else " "
        )
        return _render_tag(
            "p", self.text(0, 30) + phrase + self.text(1, 30), self.text_classes()
        )

    def listing(self) -> str:
        items = (
            self.links()
            if self.chance(0.2)
            else "".join(_render_tag("li", self.text(1, 8)) for _ in range(4))
        )
        return _render_tag(self.one_of("ul", "ol"), items, self.text_classes())

    def table(self) -> str:
        rows = (
            _render_tag(
                "tr", "".join(_render_tag(tag, self.text(0, 2)) for _ in range(3))
            )
            for tag in ("th", "td", "td")
        )
        return _render_tag(
            "table",
            _render_tag(self.one_of("thead", "tbody"), "".join(rows)),
            self.text_classes(),
        )

    def display(self) -> str:
        outer_tag, inner_tag = self.one_of(
            ("blockquote", "p"), ("figure", "figcaption"), ("pre", "code"), ("div", "p")
        )
        return _render_tag(
            outer_tag, _render_tag(inner_tag, self.text(3, 30)), self.text_classes()
        )

    def inset(self) -> str:
        return "\0" + self.furniture(
            self.one_of(*(kind for kind in BOILERPLATE_WORDS if kind != "header"))
        )

    def surrounding(self) -> str:
        if self.chance(0.75):
            return self.furniture(self.one_of(*BOILERPLATE_WORDS))
        return _render_tag(
            "div",
            self.one_of(
                _render_tag("ul", self.links()), _render_tag("div", self.text(3, 15))
            ),
        )

    def furniture(self, kind: str) -> str:
        content = self.one_of(
            self.text(2, 40), self.paragraph(), _render_tag("ul", self.links())
        )
        if kind == "comments":
            item_tag = self.one_of("article", "div", "li")
            content = "".join(
                _render_tag(item_tag, _render_tag("p", self.text(5, 120)))
                for _ in range(self.random.randint(1, 5))
            )
        elif kind == "sidebar" and self.chance(0.2):
            content = _render_tag("article", content)
        if self.chance(0.3):
            content = (
                _render_tag("h1" if kind == "header" else "h3", self.text(1, 3))
                + content
            )
        if kind in _BOILERPLATE_ELEMENTS and self.chance(0.4):
            attributes = [
                "",
                "",
                f" id='{self.rare_word()}'",
                f" class='{self.one_of(*_CONTENT_WORDS, *_BOX_WORDS)}'",
            ]
            return _render_tag(
                _BOILERPLATE_ELEMENTS[kind], content, self.one_of(*attributes)
            )
        keyword = self.one_of(*BOILERPLATE_WORDS[kind].split())
        box = self.one_of(*_BOX_WORDS)
        values = [
            keyword,
            keyword,
            f"{keyword}-{box}",
            f"{box}-{keyword}",
            f"{self.one_of(*_CONTENT_WORDS)}-{keyword}",
        ]
        attributes = [
            f" {attribute}='{value}'"
            for attribute in ("class", "id")
            for value in values
        ]
        random_word = self.rare_word()
        attributes += [
            f" class='{value} {extra_class}'"
            for value in (f"{random_word}-{keyword}", f"{keyword}-{random_word}")
            for extra_class in ("", box)
        ]
        tag = (
            "div"
            if self.chance(0.5)
            else self.one_of("section", "span", "ul", "ol", "table", "figure")
        )
        return _render_tag(tag, content, self.one_of(*attributes))

    def wrapper_classes(self) -> str:
        """Generate a wrapper's class attribute. As in real templates, it may name enclosed boilerplate or its state."""
        content = self.one_of(*_CONTENT_WORDS)
        box = self.one_of(*_BOX_WORDS)
        boilerplate = self.furniture_word()
        plain_classes = [
            content,
            box,
            f"{content}-{box}",
            f"{content}-{self.one_of(*_CONTENT_WORDS)}",
            self.rare_word(),
        ]
        state = self.one_of(*_STATE_WORDS)
        mixed_classes = [
            f"{content} {boilerplate}-{state}",
            f"{content}-{boilerplate}-{box}",
            f"{content}-and-{boilerplate}",
        ]
        return (
            f" class='{self.one_of(*plain_classes, *mixed_classes)}'"
            if self.chance(0.7)
            else ""
        )

    def text_classes(self) -> str:
        return (
            f" class='{self.one_of(self.rare_word(), self.one_of(*_TEXT_WORDS))}'"
            if self.chance(0.2)
            else ""
        )

    def links(self) -> str:
        return "".join(
            _render_tag("li", _render_tag("a", self.text(1, 4)))
            for _ in range(self.random.randint(2, 7))
        )

    def text(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self.random.choices(self.words, k=self.random.randint(min_words, max_words))
        )

    def furniture_word(self) -> str:
        return self.one_of(*self.one_of(*BOILERPLATE_WORDS.values()).split())

    def rare_word(self) -> str:
        return "".join(self.random.choices("bcdfghjklmnpqrstvwxz", k=6))

    def one_of(self, *options: object) -> object:
        return self.random.choice(options)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability


def _render_tag(tag: str, content: str, attributes: str = "") -> str:
    return f"<{tag}{attributes}>{content}</{tag}>"
