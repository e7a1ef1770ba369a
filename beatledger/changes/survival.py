"""Kaplan-Meier survival analysis of the time from filing to arrest."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, min_by, product, struct

from beatledger.changes.versions import VERSION_ORDER, type_key
from beatledger.functions.times import seconds_between
from beatledger.operators.aggregates import count_with_arrests, global_aggregate
from beatledger.plans.lineage import written
from beatledger.plans.skew import salted_join

_SECONDS_PER_DAY = 24 * 3600


def compute_arrest_curves(updates: DataFrame) -> DataFrame:
    """Compute the cumulative `arrested_share` per `type_key` by whole `days` since first filing.

    An incident is observed until a message deletes it or reports an arrest, or until the feed ends.
    Without an arrest it is `censored`: it is `at_risk` until then, and its later outcome is unknown.
    """
    version = struct(*VERSION_ORDER)
    is_delete = col("change_kind") == "delete"
    filings = written(
        updates.filter("change_kind = 'insert'")
        .groupBy("incident_id")
        .agg(
            F.min(version).alias("filed"), min_by(type_key(), version).alias("type_key")
        )
    )
    end_events = updates.filter(is_delete | col("arrest")).select(
        "incident_id", version.alias("sent"), (~is_delete).alias("arrest")
    )
    first_end_events = (
        salted_join(end_events, filings.drop("type_key"), ["incident_id"])
        .filter("sent >= filed")
        .groupBy("incident_id")
        .agg(
            F.min("sent.updated_at").alias("end"),
            min_by("arrest", "sent").alias("arrest"),
        )
    )
    durations = (
        filings.join(first_end_events, "incident_id", "left")
        .withColumn(
            "end", coalesce("end", global_aggregate(updates, F.max("updated_at")))
        )
        .withColumn("seconds", seconds_between("filed.updated_at", "end"))
        .withColumn("days", (col("seconds") / _SECONDS_PER_DAY).cast("int"))
    )

    type_window = Window.partitionBy("type_key")
    survival_prob = product(1 - col("arrests") / col("at_risk")).over(
        type_window.orderBy("days")
    )
    return (
        count_with_arrests(durations, ["type_key", "days"])
        .withColumn("at_risk", F.sum("n").over(type_window.orderBy(desc("days"))))
        .withColumn("censored", col("n") - col("arrests"))
        .withColumn("arrested_share", 1 - survival_prob)
        .select("type_key", "days", "at_risk", "arrests", "censored", "arrested_share")
    )
