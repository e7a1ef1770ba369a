"""Comparison of two saved runs of a report."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, when

from beatledger.functions.numbers import (
    to_bigint_checked,
    zero_if_null,
    to_wide_decimal,
)
from beatledger.operators.aggregates import global_aggregate
from beatledger.plans.lineage import checkpointed
from beatledger.sources.count_files import parse_counts


def compare_latest_runs(count_lines: DataFrame) -> DataFrame:
    """Return each key's totals from the two latest runs of its report, with `delta` and `status`.

    `count_lines` has `report`, `run_date` and `line` columns. A run is included even if it has no
    valid lines. A key missing from a run has a null total, which is distinct from a total of 0.
    `status` is `added`, `removed`, `same` or `changed`.
    """
    recency = row_number().over(Window.partitionBy("report").orderBy(desc("run_date")))
    all_runs = count_lines.select("report", "run_date").distinct()
    runs = checkpointed(
        all_runs.withColumn("recency", recency).filter(col("recency") <= 2)
    )

    # Skip parsing older runs, and pre-aggregate because the join keys have low cardinality.
    recent_lines = count_lines.filter(
        col("run_date") >= global_aggregate(runs, F.min("run_date"))
    )
    run_totals = (
        parse_counts(recent_lines)
        .groupBy("report", "run_date", "key")
        .agg(F.sum(to_wide_decimal("n")).alias("total"))
        .join(runs, ["report", "run_date"])
    )
    pivoted_totals = run_totals.groupBy("report", "key").agg(
        to_bigint_checked(F.max(when(col("recency") == 2, col("total")))).alias(
            "previous_n"
        ),
        to_bigint_checked(F.max(when(col("recency") == 1, col("total")))).alias(
            "current_n"
        ),
    )
    previous = col("previous_n")
    current = col("current_n")
    status = (
        when(previous.isNull(), "added")
        .when(current.isNull(), "removed")
        .when(previous == current, "same")
        .otherwise("changed")
    )
    delta = to_bigint_checked(
        to_wide_decimal(zero_if_null(current)) - to_wide_decimal(zero_if_null(previous))
    )
    return pivoted_totals.withColumns({"delta": delta, "status": status})
