"""Validate raw lines and parse their fields into typed columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lower, size, trim, when

from beatledger.functions.fields import split_quoted, unquoted_field
from beatledger.functions.numbers import parse_digits
from beatledger.functions.text import trim_white_space
from beatledger.functions.times import parse_export_time
from beatledger.plans.hints import with_columns_no_pushdown
from beatledger.schemas import (
    EXPORT_FIELDS,
    FIELD_INDEX,
    HEADER_MARKER,
    INCIDENT_COLUMNS,
)

# A line is rejected if one of these fails to parse. Any other unparseable value becomes null.
_REQUIRED_COLUMNS = ("incident_id", "occurred_at")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add the trimmed line (`text`), its `fields`, and a rejection `reason` (null if valid).

    The reason is the first match among `blank`, `bad_quotes`, `header`, `wrong_width`,
    `bad_id` and `bad_date`. Fields are read by position, regardless of any header.
    """
    trimmed = with_columns_no_pushdown(lines, text=trim_white_space("line"))
    split_lines = with_columns_no_pushdown(trimmed, fields=split_quoted("text"))
    reason = (
        when(col("text") == "", "blank")
        .when(col("fields").isNull(), "bad_quotes")
        .when(lower(_field_text("incident_id")) == HEADER_MARKER.lower(), "header")
        .when(size("fields") != len(EXPORT_FIELDS), "wrong_width")
        .when(col("incident_id").isNull(), "bad_id")
        .when(col("occurred_at").isNull(), "bad_date")
    )
    return with_columns_no_pushdown(
        with_typed_columns(split_lines, _REQUIRED_COLUMNS), reason=reason
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Run `validate_lines` and add the 15 incident columns, valid only where `reason` is null."""
    optional_columns = [
        column for column in INCIDENT_COLUMNS if column not in _REQUIRED_COLUMNS
    ]
    return with_typed_columns(validate_lines(lines), optional_columns)


def get_accepted_lines(lines: DataFrame) -> DataFrame:
    """Return lines that pass `validate_lines`, with `text` and the 15 incident columns added."""
    accepted = parse_lines(lines).filter(col("reason").isNull())
    return accepted.select(*lines.columns, "text", *INCIDENT_COLUMNS)


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return lines that fail `validate_lines`, unchanged, with their `reason` added."""
    return (
        validate_lines(lines)
        .filter(col("reason").isNotNull())
        .select(*lines.columns, "reason")
    )


def parse_accepted_lines(df: DataFrame, text_column: str) -> DataFrame:
    """Add the 15 incident columns parsed from the already validated lines in `text_column`."""
    return with_typed_columns(
        df.withColumn("fields", split_quoted(text_column)), INCIDENT_COLUMNS
    )


def with_typed_columns(split_lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add incident `columns` parsed from quoted `fields`; empty or invalid values become null."""
    extracted = split_lines.withColumns(
        {column: _field_text(column) for column in columns}
    )
    return extracted.withColumns({column: _cast_field(column) for column in columns})


def _field_text(column: str) -> Column:
    return trim(unquoted_field(FIELD_INDEX[column]))


def _cast_field(column: str) -> Column:
    match EXPORT_FIELDS[FIELD_INDEX[column]].type:
        case "string":
            return expr(f"nullif({column}, '')")
        case "boolean":
            return expr(
                f"CASE lower({column}) WHEN 'true' THEN true WHEN 'false' THEN false END"
            )
        case "timestamp_ntz":
            return parse_export_time(column)
        case integer_type:
            return parse_digits(column, integer_type)
