"""Column expressions for file contents exported by a code host: line-wrapped base64 with a git blob hash."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_BASE64_PATTERN = r"\A[A-Za-z0-9+/]*+={0,2}\z"


def strip_line_wrapping(content: Column | str) -> Column:
    """Remove line breaks and other whitespace from base64 text."""
    return F.regexp_replace(content, r"\s+", "")


def decoded_bytes(content: Column | str) -> Column:
    """Decode padded standard base64 to bytes, ignoring whitespace. Return null for invalid input."""
    stripped = strip_line_wrapping(content)
    return F.unbase64(
        F.when(
            (F.octet_length(stripped) % 4 == 0) & stripped.rlike(_BASE64_PATTERN),
            stripped,
        )
    )


def as_text(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing each maximal invalid sequence with U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))


def decode_base64_text(content: Column | str) -> Column:
    """Decode base64 content to text. Return null if the base64 is malformed."""
    return as_text(decoded_bytes(content))


def encoded(text: Column) -> Column:
    """Encode the text's UTF-8 bytes as base64 without line wrapping."""
    return strip_line_wrapping(F.base64(text.cast("binary")))


def blob_sha(data: Column) -> Column:
    """Compute the git blob SHA-1 of the given bytes."""
    header = F.concat(F.lit("blob "), F.octet_length(data).cast("string"), F.lit("\0"))
    return F.sha1(F.concat(header.cast("binary"), data.cast("binary")))
