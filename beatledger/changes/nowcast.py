"""Adjust recent daily counts for late-arriving filings using the chain-ladder method."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    datediff,
    desc,
    explode,
    expr,
    next_day,
    product,
    try_divide,
)

from beatledger.changes.versions import type_key
from beatledger.functions.numbers import zero_if_null
from beatledger.functions.times import day_of
from beatledger.operators.aggregates import count_by, global_aggregate
from beatledger.plans.lineage import checkpointed


def nowcast(updates: DataFrame) -> DataFrame:
    """Estimate filings per `type_key` and `day` at each `as_of`, the Monday after a feed week.

    `estimate` scales `known_n` by the growth of older days beyond the same age, as seen at `as_of`.
    `eventual_n` is the count over the full feed. Days before the feed began are excluded because
    their earliest filings are missing. Filings dated after their arrival are also excluded.
    """
    received_day = day_of("received_at")
    filings = (
        updates.filter("change_kind = 'insert'")
        .select(
            "update_id",
            type_key(),
            day_of("occurred_at").alias("day"),
            received_day.alias("came"),
        )
        .filter(
            col("day").between(
                global_aggregate(updates, F.min(received_day)), col("came")
            )
        )
        .distinct()
    )
    # The explode is cheap: there is only one cutoff per week, and the rows are already aggregated.
    counts_by_cutoff = (
        checkpointed(count_by(filings, ["type_key", "day", "came"]))
        .withColumn(
            "cutoffs",
            global_aggregate(updates, collect_set(next_day(received_day, "Monday"))),
        )
        .withColumn(
            "as_of", explode(F.filter("cutoffs", lambda cutoff: cutoff > col("day")))
        )
        .withColumn("age", datediff("as_of", "day") - 1)
        .withColumn("known", expr("if(came < as_of, n, 0)"))
    )
    daily_counts = counts_by_cutoff.groupBy("as_of", "type_key", "day", "age").agg(
        F.sum("known").alias("known_n"), F.sum("n").alias("eventual_n")
    )
    estimate = zero_if_null(col("known_n") * col("growth")).alias("estimate")
    return daily_counts.join(
        _compute_growth_factors(counts_by_cutoff.filter("known > 0")),
        ["as_of", "age"],
        "left",
    ).select("as_of", "type_key", "day", "known_n", estimate, "eventual_n")


def _compute_growth_factors(known_counts: DataFrame) -> DataFrame:
    """Compute the cumulative development factor (`growth`) for each cutoff and `age`.

    A filing counts as growth at the age just before its arrival. From then until its day's current
    age, it is part of the base that growth is measured against. The base is a running sum of `step`.
    """
    delay = "datediff(came, day)"
    stack_expr = f"stack(3, {delay} - 1, 0L, n, {delay}, n, 0L, age, -n, 0L) AS (age, step, added)"
    cutoff_window = Window.partitionBy("as_of")
    base_count = F.sum("step").over(cutoff_window.orderBy("age"))
    growth = product("factor").over(cutoff_window.orderBy(desc("age")))
    return (
        known_counts.selectExpr("as_of", stack_expr)
        .groupBy("as_of", "age")
        .agg(F.sum("step").alias("step"), F.sum("added").alias("added"))
        .withColumn("factor", 1 + zero_if_null(try_divide("added", base_count)))
        .select("as_of", "age", growth.alias("growth"))
    )
