"""Expressions for extracting values from `fields`, the array produced by splitting a line."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    get,
    lit,
    lower,
    regexp_extract_all,
    size,
    split,
    substring_index,
    when,
)

from beatledger.functions.text import as_column
from beatledger.schemas import HEADER_MARKER

ARRESTED = "Arrested"
NOT_ARRESTED = "Not Arrested"

# Matches a fully quoted field or a field with no quotes. The quantifiers are possessive so that
# matching neither backtracks nor recurses, regardless of line length.
_CSV_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'
_CSV_LINE = rf"\A(?:{_CSV_FIELD})(?:,(?:{_CSV_FIELD}))*+\z"


def field(index: int | Column) -> Column:
    """Return the field at zero-based `index`, or null if the line has too few fields."""
    return get("fields", index)


def is_header(marker: str = HEADER_MARKER) -> Column:
    """Check whether the first field equals `marker` exactly. Reports use this to detect headers."""
    return field(0) == marker


def is_header_ignore_case() -> Column:
    """Check whether the first field equals the header marker, ignoring case."""
    return lower(field(0)) == HEADER_MARKER.lower()


def is_blank() -> Column:
    """Check whether the line was empty, i.e. it split into a single empty field."""
    return (size("fields") == 1) & (field(0) == "")


def year_token(date_text: Column | str) -> Column:
    """Return the third `/` token before the first space, or null. The date is not validated."""
    return get(split(substring_index(date_text, " ", 1), "/", 4), 2)


def flag_label(
    flag_text: Column | str, true_label: str = ARRESTED, false_label: str = NOT_ARRESTED
) -> Column:
    """Map `true` (any case) to `true_label` and anything else, including null, to `false_label`."""
    return when(lower(flag_text) == "true", true_label).otherwise(false_label)


def split_quoted(line: Column | str) -> Column:
    """Split a line on commas outside quotes, returning null if the quoting is malformed.

    Fields keep their quotes, so the cost of unquoting applies only to fields that are used.
    """
    line = as_column(line)
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_CSV_FIELD}),"))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_CSV_LINE), quoted_fields
    )


def unquoted_field(index: int, column: str = "fields") -> Column:
    """Return a `split_quoted` field with enclosing quotes stripped and doubled quotes unescaped."""
    value = f"get({column}, {index:d})"
    inner = f"substr({value}, 2, length({value}) - 2)"
    return expr(
        f"""if(startswith({value}, '"'), replace({inner}, '""', '"'), {value})"""
    )
