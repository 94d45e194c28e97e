"""Predicates, extraction and labeling helpers for string columns."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def starts_with_any(text: Column, prefixes: Iterable[str]) -> Column:
    """Return whether the text starts with any of the prefixes (case-sensitive)."""
    return reduce(or_, (text.startswith(prefix) for prefix in prefixes), F.lit(False))


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Return whether the text contains any of the substrings (case-sensitive)."""
    return reduce(
        or_, (text.contains(substring) for substring in substrings), F.lit(False)
    )


def first_match(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Extract a capture group from the first regex match, or null if there is no match or the group is empty."""
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def last_segment(url: Column | str) -> Column:
    """Return the substring after the last slash, or the whole string if there is no slash."""
    return F.substring_index(url, "/", -1)


def first_label(
    conditions: Mapping[str, Column], otherwise: Column | str | None = None
) -> Column:
    """Return the first label whose condition is true, falling back to ``otherwise``."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in conditions.items()),
        F.lit(otherwise)
    )


def all_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of all labels whose conditions are true, in the given order."""
    return F.array_compact(
        F.array(*(F.when(condition, label) for label, condition in conditions.items()))
    )
