"""Decoding expressions that, unlike Spark's `decode` and `unbase64`, never raise on malformed input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from glasshouse.functions.text import ColumnOrName, as_column, matches


def is_utf8(content: ColumnOrName) -> Column:
    return F.is_valid_utf8(as_column(content).cast("string"))


def decode_utf8_strict(content: ColumnOrName) -> Column:
    """Decode as UTF-8, returning null if any byte sequence is invalid."""
    return F.try_validate_utf8(as_column(content).cast("string"))


def lossy_utf8(content: ColumnOrName) -> Column:
    """Decode as UTF-8, replacing each maximal invalid sequence with U+FFFD."""
    return F.make_valid_utf8(as_column(content).cast("string"))


def utf8_or_latin1(content: ColumnOrName) -> Column:
    """Decode as UTF-8, falling back to Latin-1 for the entire value if any byte sequence is invalid."""
    return F.coalesce(decode_utf8_strict(content), F.decode(content, "ISO-8859-1"))


def strip_bom(text: ColumnOrName) -> Column:
    return F.regexp_replace(text, "\\A\ufeff", "")


def from_base64(text: ColumnOrName) -> Column:
    """Decode padded RFC 4648 base64 to bytes, returning null for any other input."""
    is_valid = (F.octet_length(text) % 4 == 0) & matches(text, "[A-Za-z0-9+/]*+={0,2}")
    return F.when(is_valid, F.unbase64(text))
