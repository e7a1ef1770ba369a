"""Expressions for trimming text and normalizing it into grouping keys."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    expr,
    lit,
    lower,
    regexp_replace,
    sha2,
    trim,
    unhex,
    when,
)

# All characters treated as whitespace, in code point order.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Keys are lowercase, so these sentinel values cannot collide with a real key.
NO_KEY = "NONE"
ALL_KEYS = "ALL"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a `Column`; return an existing `Column` unchanged."""
    return col(value) if isinstance(value, str) else value


def trim_white_space(column: str) -> Column:
    """Trim leading and trailing whitespace from `column`.

    `btrim` decodes the whole string, which costs more than splitting it. Nearly all lines begin
    and end with a printable ASCII byte, so a fast path returns those unchanged.
    """
    has_printable_ends = expr(
        f"""substr(binary({column}), 1, 1) BETWEEN binary('!') AND binary('~')
        AND substr(binary({column}), -1, 1) BETWEEN binary('!') AND binary('~')"""
    )
    return when(has_printable_ends, col(column)).otherwise(
        btrim(column, lit(WHITE_SPACE))
    )


def clean_key(text: Column | str) -> Column:
    """Left-trim `text`; return null if it is empty or has a tab, which would break `key<TAB>n`."""
    text = as_column(text)
    stripped = regexp_replace(text, f"^[{WHITE_SPACE}]+", "")
    key = when(text.between("!", "~"), text).otherwise(stripped)
    return when((key != "") & ~key.contains("\t"), key)


def report_key(text: Column | str) -> Column:
    """Normalize `text` into a grouping key for count reports, preserving trailing whitespace."""
    return clean_key(lower(text))


def name_key(text: Column | str) -> Column:
    """Trim spaces and lowercase a name from a typed table; return null if the result is empty."""
    trimmed = trim(text)
    return when(trimmed != "", lower(trimmed))


def fill_null_key(key: Column | str) -> Column:
    """Replace a null `key` with the `NONE` sentinel."""
    return coalesce(key, lit(NO_KEY))


def fingerprint(text: Column | str) -> Column:
    """Return a 32-byte SHA-256 digest to replace the full line in shuffles and streaming state."""
    return unhex(sha2(text, 256))
