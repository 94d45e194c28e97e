"""Unicode, case and whitespace normalization for free text."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.functions.batches import map_distinct_values


def compose(text: str) -> str:
    """Normalize text to Unicode NFC."""
    return unicodedata.normalize("NFC", text)


def folded(text: Column | str) -> Column:
    """Normalize text to NFC, lowercase it, and collapse and trim whitespace."""
    return F.trim(
        F.regexp_replace(
            F.lower(map_distinct_values(compose, "string", text)), r"\s+", " "
        )
    )
