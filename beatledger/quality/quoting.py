"""Impact of quoted commas on report counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from beatledger.functions.fields import split_quoted, unquoted_field
from beatledger.operators.records import drop_blank_lines, split_fields
from beatledger.plans.hints import with_columns_no_pushdown
from beatledger.reports.keys import REPORT_FIELDS, unpivot_report_keys, with_field_keys


def compare_splits(lines: DataFrame) -> DataFrame:
    """Compute plain (`plain_n`) and quote-aware (`quoted_n`) counts for all four reports.

    Both counts come from a single scan. Lines without quotes parse the same either way and are
    split only once. Lines with malformed quoting count only toward `plain_n`.
    """
    last_index = max(REPORT_FIELDS.values())
    has_quotes = col("line").contains('"')
    records = with_columns_no_pushdown(
        split_fields(drop_blank_lines(lines), last_index=last_index),
        quoted_fields=when(has_quotes, split_quoted("line")),
    )
    plain = col("fields")
    unquoted = array(
        *(unquoted_field(index, "quoted_fields") for index in range(last_index + 1))
    )
    variants = when(
        has_quotes,
        array(
            _build_split_variant(plain, quoted=False),
            _build_split_variant(unquoted, plain=False),
        ),
    ).otherwise(array(_build_split_variant(plain)))
    return (
        unpivot_report_keys(
            with_field_keys(records.select(inline(variants))), keep=["plain", "quoted"]
        )
        .groupBy("report", "key")
        .agg(count_if("plain").alias("plain_n"), count_if("quoted").alias("quoted_n"))
    )


def _build_split_variant(
    fields: Column, plain: bool = True, quoted: bool = True
) -> Column:
    """Build a struct of parsed `fields` and flags marking which counts they contribute to."""
    return struct(
        fields.alias("fields"), lit(plain).alias("plain"), lit(quoted).alias("quoted")
    )
