"""Shared text sanitization, word extraction and hashing expressions for the corpus operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def extract_words(text: Column | str) -> Column:
    """Split text into an array of words, preserving their order."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def text_digest(value: Column) -> Column:
    """Return the SHA-256 hash truncated to 16 bytes. The collision probability is 1e-15 for a trillion texts."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))
