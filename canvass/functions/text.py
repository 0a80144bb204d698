"""Column expressions for cleaning raw text."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    col,
    left,
    length,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    octet_length,
    regexp_extract_all,
    substring,
    substring_index,
    trim,
    try_element_at,
    try_validate_utf8,
    when,
)


def null_if_empty(text: str | Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def normalize_text(text: str | Column) -> Column:
    """Trim and lowercase text, returning null if the result is empty."""
    return null_if_empty(lower(trim(text)))


def decode_utf8(column: str) -> Column:
    """Decode a binary column as UTF-8, returning null if it is invalid."""
    return try_validate_utf8(col(column).cast("string"))


def parse_unsigned_int(text: Column, max_digits: int) -> Column:
    """Parse 1 to `max_digits` ASCII digits; return null for signs, separators or other input."""
    return when(text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), text.try_cast("bigint"))


def truncate_bytes(text: Column, max_bytes: int) -> Column:
    """Truncate text to at most `max_bytes` UTF-8 bytes without splitting a character."""
    # With one extra byte, the last character (complete or partial) is the first that does not fit.
    prefix = make_valid_utf8(
        substring(text.cast("binary"), 1, max_bytes + 1).cast("string")
    )
    truncated = left(text, length(prefix) - 1)
    return when(octet_length(text) > max_bytes, truncated).otherwise(text)


def extract_tag_text(text: str | Column, tag: str) -> Column:
    """Extract the raw text of the first `<tag>...</tag>` on the last matching line, or null.

    The input need not be well-formed XML. Each match consumes the rest of its line even if the tag
    is unclosed, which keeps the scan linear on long lines with many unclosed tags.
    """
    closing_tag = f"</{tag}>"
    pattern = rf"<{re.escape(tag)}>([^\n]*?{re.escape(closing_tag)})?[^\n]*"
    closed_matches = array_remove(regexp_extract_all(text, lit(pattern), 1), "")
    return substring_index(try_element_at(closed_matches, lit(-1)), closing_tag, 1)
