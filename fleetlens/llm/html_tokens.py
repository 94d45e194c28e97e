"""A lenient HTML tokenizer that emits tag and text tokens and builds their element tree."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

# Elements whose content is never body text.
_OPAQUE_TAGS = "script|style|title|textarea|select|noscript|template|iframe|svg"
_MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    |<(?P<opaque>{_OPAQUE_TAGS})(?=[\s/>])[^>]*+(?:(?<=/)>|.*?(?:</(?P=opaque)\s*>|\Z))
    |<(?P<slash>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    |<[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)

# HTML element categories: void (no end tag), inline, and block elements that get their own weight.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strong sub sup time tt"
    " u var wbr".split()
)
_BLOCK_TAGS = set(
    "article blockquote body br dd div dl dt figcaption figure h1 h2 h3 h4 h5 h6 header hr li main ol p pre section"
    " table tbody td th thead tr ul".split()
)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element whose start tag is at ``offset``. Once it is closed, counts are final and include descendants."""

    name: str
    offset: int
    attributes: dict[str, str]
    parent: "Element | None"
    words: int = 0
    link_words: int = 0
    own_paragraph_words: int = 0
    has_heading: bool = False


class Token(NamedTuple):
    """A tag of ``element`` or, if ``tag`` is empty, a ``text`` node directly inside it with word count ``words``.

    End tags are prefixed with a slash, and unknown tag names are normalized to ``other``.
    """

    offset: int
    tag: str
    text: str
    words: int
    element: Element
    in_link: bool

    @property
    def breaks_line(self) -> bool:
        """Whether this token is a boundary between text blocks."""
        return bool(self.tag) and self.tag.lstrip("/") not in _INLINE_TAGS

    @property
    def opens(self) -> bool:
        """Whether this is the start tag of its element. Void tags belong to the enclosing element."""
        return self.offset == self.element.offset


def tokenize_html(page: str) -> Iterator[Token]:
    """Yield tokens in document order, with character references decoded. An unnamed root element encloses them all."""
    current, position = Element("", -1, {}, None), 0
    open_counts: Counter[str] = Counter()
    for match in _MARKUP.finditer(page + "<!>"):
        if match.start() > position:
            text = _decode_entities(page[position : match.start()])
            in_link = open_counts["a"] > 0
            word_count = len(text.split())
            current.words += word_count
            current.link_words += word_count * in_link
            yield Token(position, "", text, word_count, current, in_link)
        position = match.end()
        if not match["name"]:
            continue
        name, element = match["name"].lower(), current
        # An end tag also closes unclosed descendants. A new p, li or a closes a current element of the same name.
        if open_counts[name] and (
            match["slash"] or (name == current.name and name in ("p", "li", "a"))
        ):
            target_count = open_counts[name] - 1
            while open_counts[name] > target_count:
                open_counts[current.name] -= 1
                element = current
                current = _close_element(current)
        if not match["slash"] and name not in _VOID_TAGS:
            attributes = {
                key.lower(): "".join(values)
                for key, *values in _ATTRIBUTE.findall(match["attributes"])
            }
            element = current = Element(name, match.start(), attributes, current)
            open_counts[name] += 1
        is_known_tag = name in _BLOCK_TAGS or name in _INLINE_TAGS
        yield Token(
            match.start(),
            match["slash"] + (name if is_known_tag else "other"),
            "",
            0,
            element,
            False,
        )
    while current.parent:
        current = _close_element(current)


def _close_element(element: Element) -> Element:
    parent = element.parent
    parent.words += element.words
    parent.link_words += element.link_words
    parent.own_paragraph_words += element.words * (element.name == "p")
    parent.has_heading |= element.has_heading or element.name in ("h1", "h2")
    return parent


def _decode_entities(text: str) -> str:
    if "&" not in text:
        return text
    # Truncate numeric references: Python rejects integers with thousands of digits, and eight already exceed Unicode.
    return html.unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))
