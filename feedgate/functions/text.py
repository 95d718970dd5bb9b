"""Cell and name cleanup for delivered files, as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The default missing-value markers of the common CSV readers; a cell equal to
# one of them (exactly, case-sensitively, before trimming) is treated as NULL.
MISSING_VALUE_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Characters stripped from both ends of a cell: Unicode white space plus the
# information separators U+001C..U+001F (the set Python's str.strip removes).
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_marker(c: Column | str) -> Column:
    """NULL when the cell is empty or a missing-value token, else the cell unchanged."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_VALUE_TOKENS), c)


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def clean_cell(c: Column | str) -> Column:
    """Missing-value markers become NULL first, then surviving text is stripped."""
    return strip_text(null_marker(c))


def table_name_from_file(file_name: Column | str) -> Column:
    """Raw table a file loads into: text before the first dot, non-word runs as '_', prefixed 'raw_'."""
    stem = F.substring_index(_col(file_name), ".", 1)
    return F.concat(F.lit("raw_"), F.regexp_replace(stem, r"(?U)[^\p{L}\p{Nd}_]+", "_"))


def file_name_of(path: Column | str) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(_col(path), "/", -1)


def header_names(header: Column | str) -> Column:
    """Header texts as a reader names them: blanks become 'Unnamed: <i>', repeats get '.1', '.2', ...

    Works on an ``array<string>`` of header texts in file order.
    """
    header = _col(header)

    def name_at(x: Column, i: Column) -> Column:
        blank = x.isNull() | (x == "")
        earlier = F.size(F.filter(F.slice(header, 1, i), lambda y: y == x))
        return (
            F.when(blank, F.concat(F.lit("Unnamed: "), i.cast("string")))
            .when(earlier > 0, F.concat(x, F.lit("."), earlier.cast("string")))
            .otherwise(x)
        )

    return F.transform(header, name_at)


def clean_header(c: Column | str) -> Column:
    """Standard column name: surrounding white space removed, spaces turned into '_'."""
    return F.replace(strip_text(c), F.lit(" "), F.lit("_"))
