"""Column expressions for parsing fields from text lines.

Spark's casts accept more than the file formats allow (``NaN``, ``1e3``, ``4d``, tab padding), so each parser validates
the text against a regex first. All parsers return null for invalid input.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number formats accepted in input files. \z, unlike $, does not match before a trailing newline.
INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
DECIMAL_PATTERN = r"\A *[+-]?[0-9]{1,15}(\.[0-9]+)? *\z"
EPOCH_SECONDS_PATTERN = r"\A[0-9]{1,10}\z"
INTEGER_LIST_PATTERN = r"\A\s*+[+-]?[0-9]++(?:\s++[+-]?[0-9]++)*+\s*+\z"

_CONTROLS_AND_SPACE = "".join(map(chr, range(0x21)))


def split_fields(line: Column, separator: str) -> Column:
    """Split on every separator and drop trailing empty fields. Quoting and escaping are not supported."""
    trimmed = F.when(
        line.endswith(separator), F.rtrim(line, F.lit(separator))
    ).otherwise(line)
    return F.split(trimmed, re.escape(separator))


def decode_text(raw_bytes: Column) -> Column:
    """Decode bytes as UTF-8, replacing each malformed sequence with U+FFFD."""
    return F.make_valid_utf8(raw_bytes.cast("string"))


def verbatim(text: Column) -> Column:
    """Return the field unchanged, preserving case and padding."""
    return text


def trim_controls(text: Column) -> Column:
    """Strip spaces, tabs and other characters up to U+0020 from both ends. Non-breaking spaces are preserved."""
    return F.trim(text, F.lit(_CONTROLS_AND_SPACE))


def to_long(text: Column) -> Column:
    """Parse a 64-bit integer."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))


def to_double(text: Column) -> Column:
    """Parse a plain decimal number as a double."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def to_money(text: Column) -> Column:
    """Parse a plain decimal number and round it to cents, with ties rounded away from zero."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("decimal(18,2)"))


def to_instant(text: Column) -> Column:
    """Parse epoch seconds as a timestamp. Values over 10 digits, such as epoch milliseconds, return null."""
    return F.when(
        text.rlike(EPOCH_SECONDS_PATTERN), F.timestamp_seconds(text.try_cast("long"))
    )


def to_longs(line: Column) -> Column:
    """Parse a line of whitespace-separated integers into an array. Values that overflow 64 bits become null."""
    return F.when(
        line.rlike(INTEGER_LIST_PATTERN),
        F.regexp_extract_all(line, F.lit(r"\S+"), 0).try_cast("array<long>"),
    )
