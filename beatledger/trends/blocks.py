"""Street block metrics. The block key has high cardinality and can be heavily skewed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, desc, inline, lit, struct, when

from beatledger.functions.times import hours, seconds_between
from beatledger.operators.aggregates import count_by, global_aggregate
from beatledger.operators.incidents import filter_not_null
from beatledger.operators.ordered import (
    running_totals,
    scan_groups,
    slice_groups,
    slice_table,
)

_REPEAT_HOURS = 30 * 24


def block_concentration(incidents: DataFrame) -> DataFrame:
    """Rank blocks by descending incident count (`position`), with cumulative count and share."""
    counts = count_by(filter_not_null(incidents, "block_key"), "block_key")
    order_cols = [desc("n"), "block_key"]
    sliced = slice_table(counts, order_cols)
    ranked = running_totals(sliced, order_cols, position=lit(1), cumulative_n=col("n"))
    share = col("cumulative_n") / global_aggregate(sliced, F.sum("n"))
    return ranked.withColumn("cumulative_share", share)


def block_repeats(incidents: DataFrame) -> DataFrame:
    """Return each incident with its block's previous incident and count over the prior 30 days.

    Incidents with the same timestamp are ordered by id, but do not count toward each other's
    `prior_30_days`.

    A sliding window would rescan 30 days for every row. Instead, each incident increments a
    running total when it occurs and decrements it 30 days later, which takes a single pass.
    """
    valid_incidents = filter_not_null(incidents, "block_key", "occurred_at")
    occurrence_event = struct(
        col("occurred_at").alias("at"), lit(False).alias("expires")
    )
    expiry_event = struct(
        (col("occurred_at") + hours(_REPEAT_HOURS)).alias("at"),
        lit(True).alias("expires"),
    )
    group_cols = ["block_key"]
    order_cols = ["at", "expires", "incident_id"]
    events = valid_incidents.select(
        "incident_id", "block_key", inline(array(occurrence_event, expiry_event))
    )
    is_incident = ~col("expires")
    events = slice_groups(events, group_cols, order_cols).withColumn(
        "incident", when(is_incident, struct("incident_id", "at"))
    )
    with_totals = scan_groups(
        events,
        group_cols,
        order_cols,
        totals={"running": when(is_incident, 1).otherwise(-1)},
        before={"previous": "incident"},
    ).filter(is_incident)

    # Incidents with the same timestamp share the running total from before the first of them.
    is_first_at_time = ~col("at").eqNullSafe(col("previous.at"))
    with_prior_count = with_totals.withColumn(
        "opening", when(is_first_at_time, col("running") - 1)
    )
    return scan_groups(
        with_prior_count, group_cols, order_cols, before={"last_opening": "opening"}
    ).select(
        "incident_id",
        "block_key",
        col("previous.incident_id").alias("previous_id"),
        seconds_between("previous.at", "at").alias("gap_seconds"),
        coalesce("opening", "last_opening").alias("prior_30_days"),
    )
