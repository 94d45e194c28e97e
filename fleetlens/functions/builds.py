"""Derive labels from raw application build and operating system release strings."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.functions.text import first_match, starts_with_any

# Patterns for build and release strings. The dots in NUMERIC_BUILD_PATTERN are intentionally unescaped so that
# dated builds such as 2024-01-15-nightly keep their date as a label.
STABLE_BUILD_PATTERN = r"^(.+)\+([0-9]+)-stable-(.+)"
NUMERIC_BUILD_PATTERN = r"^[0-9]+.[0-9]+.[0-9]+"
COMMIT_BUILD_PATTERN = r"\A([^+]+)\+[0-9]+-[^\n]+-([0-9a-f]{7})[0-9a-f]*\z"
KERNEL_SERIES_PATTERN = r"^[0-9]+\.[0-9]+"


def stable_label(build: Column, prefixes: Iterable[str]) -> Column:
    """``3.5.1-stable`` for a stable-channel build of a listed release line, else null. Pre-releases keep their name."""
    release = F.regexp_extract(build, STABLE_BUILD_PATTERN, 1)
    label = F.when(release.contains("-"), release).otherwise(
        F.concat(release, F.lit("-stable"))
    )
    return F.when(starts_with_any(release, prefixes), label)


def numeric_label(build: Column) -> Column:
    """Extract the three-part numeric prefix of a build string, or null if there is none."""
    return first_match(build, NUMERIC_BUILD_PATTERN)


def parse_build_origin(build: Column) -> Column:
    """Extract ``<release>+<short commit hash>`` from a build string, or null if either part is missing."""
    return F.concat(
        first_match(build, COMMIT_BUILD_PATTERN, 1),
        F.lit("+"),
        first_match(build, COMMIT_BUILD_PATTERN, 2),
    )


def release_group(platform: Column, release: Column) -> Column:
    """Truncate Linux kernel releases to major.minor to reduce cardinality in charts. Leave others unchanged."""
    return F.coalesce(
        F.when(platform == "linux", first_match(release, KERNEL_SERIES_PATTERN)),
        release,
    )
