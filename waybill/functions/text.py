"""String helpers shared by all jobs: trimming, case folding, hashing and base64."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace and the separators U+001C to U+001F. Spark's built-in trim only removes spaces.
WHITE_SPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)
CONTROL_CHAR_REGEX = r"[\x00-\x1f\x7f]"
VISIBLE_ASCII_REGEX = r"^[!-~]*\z"
LIST_SEPARATOR = ";"


def trim(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null. Unlike `nullif`, this evaluates the input once, even inside a conditional."""
    return F.get(F.array_remove(F.array(text), ""), 0)


def trim_to_null(text: Column | str) -> Column:
    """Trim the text, returning null if the result is empty."""
    return empty_to_null(trim(text))


def has_control_chars(text: Column) -> Column:
    """Return whether the text contains an ASCII control character."""
    return text.rlike(CONTROL_CHAR_REGEX)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase only A to Z, so that non-ASCII letters never map to ASCII ones."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def digest(value: Column | str) -> Column:
    """Return the SHA-256 digest of bytes or UTF-8 text as lowercase hex."""
    return F.sha2(value, 256)


def byte_size(value: Column | str) -> Column:
    """Return the size in bytes as a long, so that sums do not overflow."""
    return F.octet_length(value).cast("long")


def to_base64(value: Column | str) -> Column:
    """Encode as standard base64 on one line, removing the MIME line breaks that Spark inserts."""
    return F.replace(F.base64(value), F.lit("\r\n"))


def from_base64(text: Column) -> Column:
    """Decode standard, padded base64, returning null for any other input."""
    is_base64 = (F.octet_length(text) % 4 == 0) & text.rlike(r"^[A-Za-z0-9+/]*={0,2}\z")
    return F.unbase64(F.when(is_base64, text))


def clean_items(items: Column) -> Column:
    """Trim the items, drop empty ones and deduplicate, keeping the first occurrence."""
    return F.array_distinct(F.array_remove(F.transform(items, trim), ""))


def split_items(text: Column) -> Column:
    """Split on semicolons into trimmed, distinct, non-empty items. Null input returns an empty array.

    Spark evaluates a higher-order function and its input without codegen, so `transform` is only applied to
    strings that may need trimming.
    """
    non_null_text = F.coalesce(text, F.lit(""))
    items = F.split(non_null_text, LIST_SEPARATOR)
    trimmed = F.when(non_null_text.rlike(VISIBLE_ASCII_REGEX), items).otherwise(
        F.transform(items, trim)
    )
    return F.array_distinct(F.array_remove(trimmed, ""))


def join_items(items: Column | str) -> Column:
    """Join the items with semicolons, returning null if there are none."""
    return F.when(F.size(items) > 0, F.array_join(items, LIST_SEPARATOR))
