"""String column expressions.

The library distinguishes three kinds of missing value: *null*; *empty*, which is null or '';
and *blank*, which is null or contains only whitespace.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Code points with the Unicode White_Space property. By default, Spark's trim only removes ASCII spaces.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    # Right-trimming scans the entire string, so skip it when the last character is non-space printable ASCII.
    skip_rtrim = F.ascii(F.substring(text, -1, 1)).between(ord("!"), ord("~"))
    return F.when(skip_rtrim, F.ltrim(text, F.lit(WHITESPACE))).otherwise(
        F.btrim(text, F.lit(WHITESPACE))
    )


def empty_if_null(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def null_if_empty(text: ColumnOrName) -> Column:
    return F.nullif(text, F.lit(""))


def is_empty(text: ColumnOrName) -> Column:
    return empty_if_null(text) == ""


def is_blank(text: ColumnOrName) -> Column:
    return F.ltrim(empty_if_null(text), F.lit(WHITESPACE)) == ""


def null_if_blank(text: ColumnOrName) -> Column:
    """Replace blank text with null. Other values are returned untrimmed."""
    return F.when(~is_blank(text), as_column(text))


def normalize_text(text: ColumnOrName) -> Column:
    """Trim and lowercase the text."""
    return F.lower(strip(text))


def folded(text: ColumnOrName) -> Column:
    """Lowercase the text and keep only letters and decimal digits. Accents are preserved, and null becomes ''."""
    return F.regexp_replace(F.lower(empty_if_null(text)), r"[^\p{L}\p{Nd}]+", "")


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches `pattern`. Unlike `^...$`, this does not allow a trailing newline."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))


def is_digits(text: ColumnOrName, length: int) -> Column:
    """Check whether the text is exactly `length` ASCII digits. Null returns false."""
    return matches(empty_if_null(text), f"[0-9]{{{length}}}")


def words(text: ColumnOrName) -> Column:
    """Split the text on whitespace. Blank text returns an empty array."""
    return F.regexp_extract_all(empty_if_null(text), F.lit(r"\P{IsWhite_Space}+"), 0)


def trigrams(text: ColumnOrName) -> Column:
    """Return the distinct character trigrams."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"(?s)(?=(.{3}))."), 1))


def string_array(values: Iterable[str]) -> Column:
    """Build an array of string literals."""
    return F.array(*map(F.lit, values))


def map_lookup(key: ColumnOrName, mapping: Mapping) -> Column:
    """Look up `key` in a small literal map, returning null if it is missing. Lists of strings become arrays."""
    items = (item for pair in mapping.items() for item in pair)
    map_col = F.create_map(
        *(
            string_array(item) if isinstance(item, list | tuple) else F.lit(item)
            for item in items
        )
    )
    return F.try_element_at(map_col, as_column(key))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return a comma-separated string of the names whose condition is true, in the order given."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the first label whose condition is true, falling back to `otherwise`."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in conditions.items()),
        F.lit(otherwise),
    )
