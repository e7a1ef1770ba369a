"""Point-in-time counts by crime type, as of the end of each week."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    lag,
    lead,
    lit,
    next_day,
    struct,
)

from beatledger.changes.corrections import explode_signed_rows, sum_signed_rows
from beatledger.changes.versions import (
    VERSION_COLUMNS,
    VERSION_ORDER,
    get_changed_incident_ids,
    updates_to_versions,
    records_to_versions,
    type_key,
)
from beatledger.functions.times import day_of
from beatledger.operators.aggregates import latest_by, global_aggregate, union_all


def compute_weekly_type_counts(records: DataFrame, updates: DataFrame) -> DataFrame:
    """Count incidents and arrests per `type_key` at each `as_of`, the Monday after a feed week.

    To avoid recounting the table for every week, each incident emits a signed delta for the
    weeks in which it received a message, and the counts are running totals of those deltas.
    Each window partition has at most one row per week.
    """
    as_of = next_day(day_of("received_at"), "Monday").alias("as_of")
    columns = [*VERSION_COLUMNS, type_key(), "arrest"]
    messages = updates_to_versions(updates).select(*columns, as_of)
    stored = records_to_versions(records).select(*columns)
    changed_ids = get_changed_incident_ids(updates)
    weekly_versions = union_all(
        [
            stored.join(changed_ids, "incident_id", "left_semi"),
            latest_by(messages, ["incident_id", "as_of"], VERSION_ORDER),
        ]
    )

    incident_window = Window.partitionBy("incident_id").orderBy("as_of")
    version = struct(*VERSION_ORDER, "deleted", "type_key", "arrest")
    transitions = weekly_versions.withColumn(
        "holds", F.max(version).over(incident_window)
    )
    transitions = transitions.withColumn("held", lag("holds").over(incident_window))
    unchanged = stored.join(changed_ids, "incident_id", "left_anti").withColumn(
        "sign", lit(1)
    )
    signed_rows = union_all(
        [explode_signed_rows(transitions, "held", "holds", "as_of"), unchanged]
    )
    deltas = sum_signed_rows(signed_rows, "as_of", "type_key")

    type_window = Window.partitionBy("type_key").orderBy("as_of")
    intervals = deltas.select(
        "type_key",
        F.sum("n").over(type_window).alias("n"),
        F.sum("arrests").over(type_window).alias("arrests"),
        col("as_of").alias("since"),
        lead("as_of").over(type_window).alias("until"),
    ).withColumn("cutoffs", global_aggregate(updates, collect_set(as_of)))
    since, until = col("since"), col("until")
    cutoffs_in_interval = F.filter(
        "cutoffs",
        lambda day: (since.isNull() | (day >= since))
        & (until.isNull() | (day < until)),
    )
    return intervals.filter(col("n") > 0).select(
        explode(cutoffs_in_interval).alias("as_of"), "type_key", "n", "arrests"
    )
