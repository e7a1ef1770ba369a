"""Transformations that parse raw lines into grouping keys.

Lines have a `line` column, records add `fields`, and keyed records add `key`. Every transformation
preserves the other columns and supports both batch and streaming DataFrames.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    format_string,
    lower,
    raise_error,
    size,
    split,
    when,
)

from beatledger.functions.fields import (
    ARRESTED,
    NOT_ARRESTED,
    field,
    flag_label,
    is_header,
    year_token,
)
from beatledger.functions.text import as_column, clean_key, trim_white_space
from beatledger.plans.hints import with_columns_no_pushdown
from beatledger.schemas import HEADER_MARKER


def trim_lines(lines: DataFrame) -> DataFrame:
    """Trim leading and trailing whitespace from `line`."""
    return with_columns_no_pushdown(lines, line=trim_white_space("line"))


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Trim `line` and drop rows where the result is empty."""
    return trim_lines(lines).filter(F.col("line") != "")


def split_fields(
    lines: DataFrame, sep: str = ",", last_index: int | None = None
) -> DataFrame:
    """Split `line` on the literal `sep` into a `fields` array, preserving empty fields.

    The split is not quote-aware, so a quoted separator shifts all later fields. Pass `last_index`
    to avoid splitting unused fields; anything after that index is kept as a single element.
    """
    if not sep:
        raise ValueError("the separator must not be empty")
    limit = -1 if last_index is None else last_index + 2
    return with_columns_no_pushdown(lines, fields=split("line", re.escape(sep), limit))


def require_field(records: DataFrame, index: int) -> DataFrame:
    """Drop records that are too short to contain field `index`."""
    if index < 0:
        raise ValueError(f"fields count from 0, got index {index}")
    return records.filter(size("fields") > index)


def drop_header(records: DataFrame, marker: str = HEADER_MARKER) -> DataFrame:
    """Drop every record whose first field is exactly `marker`, anywhere in the input."""
    return records.filter(~is_header(marker))


def select_field(records: DataFrame, index: int) -> DataFrame:
    """Add a `key` column with the lowercased value of field `index`."""
    return records.withColumn("key", lower(field(index)))


def extract_year(df: DataFrame, col: Column | str, on_error: str = "fail") -> DataFrame:
    """Extract the year token from the date string in `col` into `key`, dropping null dates.

    A date with fewer than three `/`-separated tokens fails the job, or is dropped if
    `on_error="drop"`.
    """
    if on_error not in ("fail", "drop"):
        raise ValueError(f"on_error must be 'fail' or 'drop', got {on_error!r}")
    date_text = as_column(col)
    year = year_token(date_text)
    if on_error == "fail":
        error_expr = raise_error(format_string("date without a year: '%s'", date_text))
        year = coalesce(year, when(date_text.isNotNull(), error_expr))
    return with_columns_no_pushdown(df, key=year).filter(F.col("key").isNotNull())


def label_flag(
    df: DataFrame, col: Column | str, yes: str = ARRESTED, no: str = NOT_ARRESTED
) -> DataFrame:
    """Set `key` to `yes` where `col` is true or the string `true` (case-insensitive), else `no`."""
    return df.withColumn("key", flag_label(as_column(col).cast("string"), yes, no))


def clean_keys(df: DataFrame) -> DataFrame:
    """Strip leading whitespace from `key`, then drop rows whose key is empty or contains a tab."""
    return with_columns_no_pushdown(df, key=clean_key("key")).filter(
        F.col("key").isNotNull()
    )
