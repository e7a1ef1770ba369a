"""Consistency check between an incident's district and its beat."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by

from beatledger.operators.aggregates import count_by
from beatledger.operators.incidents import filter_not_null
from beatledger.plans.lineage import checkpointed
from beatledger.plans.skew import lookup_join


def find_district_conflicts(incidents: DataFrame) -> DataFrame:
    """Return incidents whose district differs from the majority district of their beat.

    A beat belongs to one district, so these are likely data entry errors even if the district
    exists. `usual_district_id` is the district of more than half of the beat's incidents, and
    `usual_share` is its share of them. Beats without a majority district produce no conflicts.
    """
    keys = ["beat_id", "district_id"]
    assignments = filter_not_null(incidents, *keys).select("incident_id", *keys)
    majority_districts = (
        count_by(assignments, keys)
        .groupBy("beat_id")
        .agg(
            max_by("district_id", "n").alias("usual_district_id"),
            (F.max("n") / F.sum("n")).alias("usual_share"),
        )
        .filter(col("usual_share") > 0.5)
    )
    return (
        lookup_join(assignments, checkpointed(majority_districts), ["beat_id"])
        .filter(col("district_id") != col("usual_district_id"))
        .select(*assignments.columns, "usual_district_id", "usual_share")
    )
