"""The dependencies that a package.json declares.

Spark's JSON functions accept trailing text and turn any value into a string, so they would find dependencies in
files that no package manager can install. The standard library's parser is as strict as those are.
"""

import json
import re

from pyspark.sql import Column

from fleetlens.functions.batches import map_distinct_values

SECTIONS = ("dependencies", "devDependencies")

_LONE_SURROGATE = re.compile("[\ud800-\udfff]")
_STRING_OR_BRACKET = re.compile(r'("(?:[^"\\]++|\\.)*+"?|[][{}])', re.DOTALL)


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _parse_json(text: str) -> object:
    try:
        return json.loads(text, parse_constant=_reject_constant, parse_int=float)
    except RecursionError:
        return _parse_json(_truncate_nesting(text))


def _truncate_nesting(text: str) -> str:
    """Validate arrays and objects innermost first, replacing those nested below the section level with ``[]``."""
    stack = [[]]
    for token in _STRING_OR_BRACKET.split(text):
        if token in ("[", "{"):
            stack.append([])
        stack[-1].append(token)
        if token in ("]", "}") and len(stack) > 1:
            value = "".join(stack.pop())
            _parse_json(value)
            stack[-1].append("[]" if len(stack) > 2 else value)
    if len(stack) > 1:
        raise ValueError("a list or object is not closed")
    return "".join(stack[0])


def read_dependencies(text: str) -> list[tuple[str, str, str | None]]:
    """Return ``(section, package, spec)`` per dependency, or an empty list if the text is not a single JSON object."""
    try:
        document = _parse_json(text)
    except ValueError:
        return []
    if not isinstance(document, dict):
        return []
    entries = {
        (section, _sanitize_surrogates(package)): (
            _sanitize_surrogates(spec) if isinstance(spec, str) else None
        )
        for section in SECTIONS
        if isinstance(document.get(section), dict)
        for package, spec in document[section].items()
    }
    return [(section, package, spec) for (section, package), spec in entries.items()]


def _sanitize_surrogates(text: str) -> str:
    """Replace lone surrogates with U+FFFD. JSON escapes can produce them, but UTF-8 cannot encode them."""
    return _LONE_SURROGATE.sub("\ufffd", text)


def parse_dependencies(text: Column) -> Column:
    """Parse package.json text into an array of ``(section, package, spec)`` structs. Non-string specs become null."""
    return map_distinct_values(
        read_dependencies,
        "array<struct<section: string, package: string, spec: string>>",
        text,
    )
