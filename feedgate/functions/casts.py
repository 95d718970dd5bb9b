"""Strict text-to-type conversions shared by every validation rule.

Staging holds text only. Each typed field is converted once, with a narrow
grammar that is identical wherever a value is checked, ranked or averaged:

* integers: exactly ``''`` (value 0) or ASCII digits with an optional sign,
  inside the signed 64-bit range;
* prices: exactly ``''`` (value 0) or a plain decimal with optional sign,
  fraction and exponent, finite;
* invoice dates: ISO date with optional time, ``yyyyMMdd``, month-first
  ``M-d-yyyy`` / ``M/d/yyyy``; a real calendar date in years 1753-9999;
  exactly ``''`` is 1900-01-01.

Every function returns a ``Column`` built from Spark built-ins, so the
conversions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted spellings, anchored so nothing may surround them.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
COMPACT_DATE_PATTERN = r"^([0-9]{4})([0-9]{2})([0-9]{2})\z"
DASH_DATE_PATTERN = r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})\z"
SLASH_DATE_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"

EMPTY_DATE = "1900-01-01 00:00:00"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_long(c: Column | str) -> Column:
    """Text to BIGINT: '' is 0, signed ASCII digits convert, anything else is NULL."""
    c = _col(c)
    return (
        F.when(c == "", F.lit(0).cast("long"))
        .when(c.rlike(INTEGER_PATTERN), c.try_cast("long"))
    )


def to_double(c: Column | str) -> Column:
    """Text to DOUBLE: '' is 0.0, plain finite decimals convert, anything else is NULL."""
    c = _col(c)
    value = c.try_cast("double")
    finite = (value != F.lit(float("inf"))) & (value != F.lit(float("-inf")))
    return (
        F.when(c == "", F.lit(0.0))
        .when(c.rlike(DECIMAL_PATTERN) & finite, value)
    )


# Years 1753 to 9999, as a pattern.
_YEAR = r"(?:175[3-9]|17[6-9][0-9]|1[89][0-9]{2}|[2-9][0-9]{3})"
# Every accepted date spelling with an allowed year, as one anchored alternation.
ANY_DATE_PATTERN = (
    r"^(?:" + _YEAR + r"-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?)?"
    r"|" + _YEAR + r"[0-9]{4}"
    r"|[0-9]{1,2}-[0-9]{1,2}-" + _YEAR + r"|[0-9]{1,2}/[0-9]{1,2}/" + _YEAR + r")\z"
)
_MONTH_FIRST = r"^([0-9]{1,2})[-/]([0-9]{1,2})[-/]([0-9]{4})\z"


def to_timestamp_ntz(c: Column | str) -> Column:
    """Text to TIMESTAMP_NTZ under the accepted date spellings; NULL otherwise.

    One anchored pattern checks the spelling and the year range; the compact
    and month-first spellings are rewritten as ISO dates; the cast to
    TIMESTAMP_NTZ then rejects impossible days and times (30 February, hour
    24, second 60) and ignores the session time zone.
    """
    c = _col(c)
    iso = F.regexp_replace(F.regexp_replace(c, COMPACT_DATE_PATTERN, "$1-$2-$3"), _MONTH_FIRST, "$3-$1-$2")
    return (
        F.when(c == "", F.lit(EMPTY_DATE).cast("timestamp_ntz"))
        .when(c.rlike(ANY_DATE_PATTERN), iso.try_cast("timestamp_ntz"))
    )


def month_first(c: Column | str) -> Column:
    """Date text written day first (``31/12/2023``, ``31-12-2023``) with its month first; other text unchanged.

    A date that is impossible day first then has a month above 12, which doesn't convert.
    """
    return F.regexp_replace(_col(c), r"^([0-9]{1,2})([-/])([0-9]{1,2})\2([0-9]{4})\z", "$3$2$1$2$4")


def fold(c: Column | str) -> Column:
    """Comparison form of free text: trailing spaces removed, then lower-cased."""
    return F.lower(F.rtrim(_col(c)))


def canonical_key(c: Column | str) -> Column:
    """Deduplication key of an invoice number: its integer text, else its folded text."""
    c = _col(c)
    return F.coalesce(to_long(c).cast("string"), fold(c))


def date_shape(c: Column | str) -> Column:
    """Spelling class of a date text, used to spot feeds that need another date order."""
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(c == "", F.lit("empty"))
        .when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.lit("iso_date"))
        .when(
            c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"),
            F.lit("iso_datetime"),
        )
        .when(c.rlike(r"^[0-9]{8}\z"), F.lit("compact"))
        .when(c.rlike(DASH_DATE_PATTERN), F.lit("dash"))
        .when(c.rlike(SLASH_DATE_PATTERN), F.lit("slash"))
        .otherwise(F.lit("other"))
    )
