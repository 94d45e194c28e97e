"""Parse and compare semantic versions, version bumps in pull request titles, and package manager pins."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.functions.text import first_label, first_match
from fleetlens.policy import parse_version

# Patterns for lowercased dependency bot pull request titles and the package manager pin in package.json.
BUMP_TITLE_PATTERN = r"bump (.+) ([0-9].+) to ([0-9].+)"
BUMPED_PACKAGE_PATTERN = r"bump ([^ ]+) from "
YARN_PIN_PATTERN = r'"packageManager"\s*:\s*"yarn@([0-9]+\.[0-9]+\.[0-9]+)[^"]*"'

# Semantic Versioning 2.0.0 grammar, allowing surrounding whitespace, plus the limits imposed by JavaScript package
# managers: at most 256 characters, and numbers exactly representable as doubles. Group 1 captures major.minor.patch.
_SPACE = r"[\s\p{Z}\ufeff]*+"
_NUMBER = r"(?:0|[1-9][0-9]{0,15})"
_PRE_RELEASE = r"(?:0|[1-9][0-9]*|[0-9]*[A-Za-z-][0-9A-Za-z-]*)"
_BUILD = r"[0-9A-Za-z-]+"
SEMVER_PATTERN = (
    rf"\A{_SPACE}(?=[0-9A-Za-z.+-]{{1,256}}+{_SPACE}\z)({_NUMBER}\.{_NUMBER}\.{_NUMBER})"
    rf"(?:-{_PRE_RELEASE}(?:\.{_PRE_RELEASE})*)?(?:\+{_BUILD}(?:\.{_BUILD})*)?{_SPACE}\z"
)
MAX_SEMVER_NUMBER = 2**53 - 1

PLAIN_VERSION_PATTERN = r"\A[0-9]{1,9}\.[0-9]{1,9}\.[0-9]{1,9}\z"
# Matches an exact version, caret range or tilde range. Group 1 captures the lower bound.
SIMPLE_RANGE_PATTERN = r"\A[~^]?([0-9]{1,16}\.[0-9]{1,16}\.[0-9]{1,16})\z"


def semver_numbers(version: Column) -> Column:
    """Parse a semantic version into ``[major, minor, patch]``, ignoring surrounding whitespace, or null if invalid."""
    components = F.split(first_match(version, SEMVER_PATTERN, 1), r"\.").cast(
        "array<bigint>"
    )
    return F.when(F.array_max(components) <= MAX_SEMVER_NUMBER, components)


def parse_plain_version(version: Column) -> Column:
    """Parse a plain ``major.minor.patch`` version (up to nine digits each) into a sortable array, otherwise null."""
    return F.when(
        version.rlike(PLAIN_VERSION_PATTERN),
        F.split(version, r"\.").try_cast("array<int>"),
    )


def bump_decision(from_version: Column, old: Column, new: Column) -> Column:
    """Classify a version bump as ``merge``, ``no_match``, ``invalid`` or ``breaking``.

    ``from_version`` is the old version string; ``old`` and ``new`` are ``semver_numbers`` arrays. Versions are
    compatible if they share a major version and, for 0.x, a minor version. Direction is not checked because the bot
    only proposes a downgrade when a release has been withdrawn.
    """
    is_compatible = (old[0] == new[0]) & ((old[0] != 0) | (old[1] == new[1]))
    conditions = {
        "no_match": from_version.isNull(),
        "invalid": old.isNull() | new.isNull(),
        "merge": is_compatible,
    }
    return first_label(conditions, otherwise="breaking")


def trim_version(version: Column) -> Column:
    """Strip surrounding whitespace from a valid semantic version."""
    return F.regexp_replace(version, _SPACE, "")


def classify_range_match(spec: Column, version: Column) -> Column:
    """Classify a valid ``version`` against a range as not_found, other_spec, obsolete, in_range or out_of_range.

    Tilde ranges allow patch updates. Caret ranges allow updates that match the lower bound up to and including its
    leftmost nonzero component.
    """
    minimum = F.split(first_match(spec, SIMPLE_RANGE_PATTERN, 1), r"\.").cast(
        "array<bigint>"
    )
    new = semver_numbers(version)
    caret_prefix_length = F.when(minimum[0] > 0, 1).when(minimum[1] > 0, 2).otherwise(3)
    prefix_length = F.when(spec.startswith("~"), 2).when(
        spec.startswith("^"), caret_prefix_length
    )
    is_allowed = (
        F.slice(new, 1, prefix_length) == F.slice(minimum, 1, prefix_length)
    ) & ~version.rlike(r"\A[^+]*-")
    conditions = {
        "not_found": spec.isNull(),
        "other_spec": minimum.isNull(),
        "obsolete": new <= minimum,
    }
    return first_label({**conditions, "in_range": is_allowed}, otherwise="out_of_range")


def extract_bumped_package(title: Column | str) -> Column:
    """Extract the lowercased package name from a single-package bump title, or null if there is no match."""
    return first_match(F.lower(title), BUMPED_PACKAGE_PATTERN, 1)


def extract_pinned_version(package_text: Column) -> Column:
    """Extract the raw ``major.minor.patch`` string from the first Yarn pin, or null if there is no pin."""
    return first_match(package_text, YARN_PIN_PATTERN, 1)


def pin_is_outdated(components: Column, minimum: str) -> Column:
    """Whether a pin is below the minimum within the same major version. Other majors need a migration, not a bump."""
    min_components = parse_version(minimum)
    return (components[0] == min_components[0]) & (
        components < F.lit(list(min_components)).cast("array<bigint>")
    )


def replace_pinned_version(package_text: Column, version: str) -> Column:
    """Replace the first Yarn pin, including any suffix, with ``version``, leaving the rest of the text unchanged."""
    return F.array_join(
        F.split(package_text, YARN_PIN_PATTERN, 2),
        f'"packageManager": "yarn@{version}"',
    )
