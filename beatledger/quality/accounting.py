"""Reconciliation of report totals against input line counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, size, when

from beatledger.functions.fields import is_blank, is_header
from beatledger.reports.keys import REPORT_FIELDS, REPORTS, has_bad_date, with_line_keys

OUTCOMES = ("blank", "too_short", "header", "bad_date", "bad_key", "counted")


def count_line_outcomes(lines: DataFrame) -> DataFrame:
    """Return `lines_read` and a count for each of the `OUTCOMES` per `source_file` and `report`.

    Only the year report drops headers and invalid dates.
    """
    outcomes = with_line_keys(lines).select(
        "source_file", *(_classify_outcome(report).alias(report) for report in REPORTS)
    )
    return (
        outcomes.unpivot("source_file", list(REPORTS), "report", "outcome")
        .groupBy("source_file", "report")
        .agg(
            count("*").alias("lines_read"),
            *(
                count_if(col("outcome") == outcome).alias(outcome)
                for outcome in OUTCOMES
            ),
        )
    )


def _classify_outcome(report: str) -> Column:
    outcome = (
        when(col(f"{report}_key").isNotNull(), "counted")
        .when(is_blank(), "blank")
        .when(size("fields") <= REPORT_FIELDS[report], "too_short")
    )
    if report == "year":
        outcome = outcome.when(is_header(), "header").when(has_bad_date(), "bad_date")
    return outcome.otherwise("bad_key")
