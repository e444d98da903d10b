"""How raw text values are read.

Raw tables keep every column as text so that bad values still load. Each check
reads those values through the same few expressions so that detection, repair
and validation agree on what a value *is*:

* ``normalize``: strip leading and trailing U+0020 spaces (tabs and newlines
  stay), then the null tokens ``''``, ``'NULL'`` and ``'null'`` become NULL.
* ``as_number``: a value is a number only when it is an optional sign, digits,
  and optionally a point and more digits; it is rounded half away from zero
  to an integer (``decimal(38, 0)``).  Anything else is NULL, never an error.
* ``as_date``: a value is a date only when it is a valid calendar date written
  exactly ``yyyy-MM-dd``.
* ``full_match``: a pattern must cover the whole value; ``\\A`` and ``\\z`` are
  used because Java's ``$`` also matches before a final newline.

All of them are built-in JVM expressions, so they stay inside whole-stage
code generation and are pushed into the scan's projection.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Spellings that stand for a missing value in exported text.
NULL_TOKENS = ("", "NULL", "null")

NUMBER_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DATE_FORMAT = "yyyy-MM-dd"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 only."""
    return F.trim(_col(c))  # much faster than trimming given characters


def normalize(c: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Trimmed value, or NULL for a null token."""
    t = strip_spaces(c)
    return F.when(~t.isin(*tokens), t)


def normalize_frame(df: DataFrame, tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Normalize every string column in place, keeping names and order."""
    return df.select(
        *[
            normalize(F.col(f"`{f.name}`"), tokens).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def as_number(c: Column | str, scale: int = 0) -> Column:
    """The value as ``decimal(38, scale)`` when it is a plain number, else NULL."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast(f"decimal(38,{scale})"))


def as_date(c: Column | str) -> Column:
    """The value as a date when it is a valid ``yyyy-MM-dd`` date, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, DATE_FORMAT))


def is_negative(c: Column | str, scale: int = 0) -> Column:
    """True when the value is a number that rounds (to ``scale``) below zero; only values with a minus sign are parsed."""
    return is_true(_col(c).startswith("-") & (as_number(c, scale) < 0))


def is_after(c: Column | str, day: dt.date) -> Column:
    """True when the value is a valid date after ``day``.

    Dates written ``yyyy-MM-dd`` sort as text, so only values that sort after ``day`` are parsed.
    """
    return is_true((_col(c) > day.isoformat()) & (as_date(c) > F.lit(day)))


def full_match(c: Column | str, pattern: str) -> Column:
    """True when the whole value matches ``pattern``; NULL for a NULL value."""
    return _col(c).rlike(r"\A(?:" + pattern + r")\z")


def is_true(predicate: Column) -> Column:
    """A predicate with unknown (NULL) read as false."""
    return F.coalesce(predicate, F.lit(False))
