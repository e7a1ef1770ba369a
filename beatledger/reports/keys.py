"""Grouping keys for all four reports, derived together so that they share a single scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when, year

from beatledger.functions.fields import (
    ARRESTED,
    NOT_ARRESTED,
    field,
    flag_label,
    is_header,
    year_token,
)
from beatledger.functions.text import report_key
from beatledger.operators.aggregates import count_by
from beatledger.operators.records import (
    drop_blank_lines,
    drop_header,
    split_fields,
    trim_lines,
)
from beatledger.plans.hints import with_columns_no_pushdown
from beatledger.schemas import FIELD_INDEX

# Index of the export field that each report reads.
REPORT_FIELDS = {
    "type": FIELD_INDEX["primary_type"],
    "location": FIELD_INDEX["location_type"],
    "year": FIELD_INDEX["occurred_at"],
    "arrest": FIELD_INDEX["arrest"],
}
REPORTS = tuple(REPORT_FIELDS)


def key_columns(reports: Sequence[str] = REPORTS) -> list[str]:
    """Return the key column names for `reports`, such as `type_key`."""
    return [f"{report}_key" for report in reports]


def field_key(report: str) -> Column:
    """Return the grouping key of a split line for `report`, or null if the line is excluded."""
    value = field(REPORT_FIELDS[report])
    if report == "arrest":
        return when(value.isNotNull(), flag_label(value))
    if report == "year":
        return report_key(when(~is_header(), year_token(value)))
    return report_key(value)


def has_bad_date() -> Column:
    """Return a predicate matching split lines that would fail the strict year report."""
    date_text = field(REPORT_FIELDS["year"])
    return date_text.isNotNull() & ~is_header() & year_token(date_text).isNull()


def with_field_keys(records: DataFrame, reports: Sequence[str] = REPORTS) -> DataFrame:
    """Add one key column per report to lines that are already split into fields."""
    return with_columns_no_pushdown(
        records, **dict(zip(key_columns(reports), map(field_key, reports)))
    )


def with_line_keys(lines: DataFrame, reports: Sequence[str] = REPORTS) -> DataFrame:
    """Trim every line, then add `fields` and one key column per report."""
    return with_field_keys(_split_report_fields(trim_lines(lines), reports), reports)


def keyed_data_lines(lines: DataFrame, reports: Sequence[str] = REPORTS) -> DataFrame:
    """Add the same columns as `with_line_keys`, dropping blank lines and headers."""
    return with_field_keys(
        drop_header(_split_report_fields(drop_blank_lines(lines), reports)), reports
    )


def with_column_keys(incidents: DataFrame) -> DataFrame:
    """Add the four key columns to typed incidents."""
    return incidents.withColumns(
        {
            "type_key": report_key("primary_type"),
            "location_key": report_key("location_type"),
            "year_key": year("occurred_at").cast("string"),
            "arrest_key": when(col("arrest"), ARRESTED).otherwise(NOT_ARRESTED),
        }
    )


def unpivot_report_keys(
    df: DataFrame, reports: Sequence[str] = REPORTS, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the key columns into (`report`, `key`) rows, dropping null keys."""
    keys = [
        col(column).alias(report)
        for report, column in zip(reports, key_columns(reports))
    ]
    return df.unpivot(list(keep), keys, "report", "key").filter(col("key").isNotNull())


def count_reports(lines: DataFrame, reports: Sequence[str] = REPORTS) -> DataFrame:
    """Count lines by `report` and `key` in one scan. The year report skips unparseable dates."""
    return count_by(
        unpivot_report_keys(with_line_keys(lines, reports), reports), ["report", "key"]
    )


def count_named_columns(incidents: DataFrame) -> DataFrame:
    """Count typed incidents by `report` and `key` for all four reports."""
    return count_by(unpivot_report_keys(with_column_keys(incidents)), ["report", "key"])


def trace_keys(lines: DataFrame) -> DataFrame:
    """Return each `line_id` with its four grouping keys and a `bad_date` flag."""
    return with_line_keys(lines).select(
        "line_id", *key_columns(), has_bad_date().alias("bad_date")
    )


def _split_report_fields(lines: DataFrame, reports: Sequence[str]) -> DataFrame:
    return split_fields(
        lines, last_index=max(REPORT_FIELDS[report] for report in reports)
    )
