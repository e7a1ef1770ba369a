"""Publish incidents with k-anonymity, so each is indistinguishable from at least k - 1 others."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, trunc

from beatledger.functions.text import ALL_KEYS, name_key
from beatledger.functions.times import day_of
from beatledger.operators.aggregates import count_by, union_all
from beatledger.plans.lineage import checkpointed, written
from beatledger.plans.skew import lookup_join
from beatledger.sources.files import require_not_exists

log = logging.getLogger(__name__)

# Location column and time granularity of each level, from finest to coarsest.
_GENERALIZATION_LEVELS = (
    ("block", "month"),
    ("beat_id", "month"),
    ("district_id", "year"),
    ("city", "year"),
)
_QUASI_IDENTIFIERS = ["type_key", "arrested", "place", "period_start"]
PUBLIC_COLUMNS = ["level", *_QUASI_IDENTIFIERS]


def generalize_incidents(incidents: DataFrame, least: int = 5) -> DataFrame:
    """Return each `incident_id` with its generalized `PUBLIC_COLUMNS`, or nulls if suppressed.

    An incident is released at the first level where its quasi-identifier group has at least `least`
    incidents, excluding those already released at a finer level.
    """
    remaining = incidents.select(
        "incident_id",
        name_key("primary_type").alias("type_key"),
        col("arrest").eqNullSafe(True).alias("arrested"),
        day_of("occurred_at").alias("day"),
        name_key("street_block").alias("block"),
        "beat_id",
        "district_id",
        lit(ALL_KEYS).alias("city"),
    )
    released = []
    for level, (location_column, period) in enumerate(_GENERALIZATION_LEVELS, start=1):
        generalized = remaining.withColumns(
            {
                "place": col(location_column).cast("string"),
                "period_start": trunc("day", period),
            }
        )
        eligible_groups = (
            count_by(generalized, _QUASI_IDENTIFIERS).dropna().filter(col("n") >= least)
        )
        eligible_groups = checkpointed(
            eligible_groups.select(*_QUASI_IDENTIFIERS, lit(level).alias("level"))
        )
        joined = written(
            lookup_join(generalized, eligible_groups, _QUASI_IDENTIFIERS, "left")
        )
        released.append(
            joined.filter("level IS NOT NULL").select("incident_id", *PUBLIC_COLUMNS)
        )
        remaining = joined.filter("level IS NULL").drop("level", location_column)
    return union_all([*released, remaining.select("incident_id")])


def publish(generalized: DataFrame, output: str, least: int = 5) -> None:
    """Write released rows to a new table without IDs; raise if a group is smaller than `least`."""
    released = generalized.filter("level IS NOT NULL").select(PUBLIC_COLUMNS)
    if (
        n_small_groups := count_by(released, PUBLIC_COLUMNS)
        .filter(col("n") < least)
        .count()
    ):
        raise ValueError(
            f"{n_small_groups} groups have fewer than {least} rows; nothing was published"
        )
    # Rebalance and sort so that row order does not leak the original filing order.
    rebalanced = released.hint("rebalance", *PUBLIC_COLUMNS).sortWithinPartitions(
        PUBLIC_COLUMNS
    )
    rebalanced.write.parquet(output)


def release_incidents(incidents: DataFrame, output: str, least: int = 5) -> DataFrame:
    """Publish a k-anonymous table (k = `least`) and log the number of suppressed incidents.

    The result maps each `incident_id` to its released values and must not be published.
    """
    require_not_exists(incidents.sparkSession, output)
    generalized = generalize_incidents(incidents, least)
    publish(generalized, output, least)
    log.info("%d incidents were withheld", generalized.filter("level IS NULL").count())
    return generalized
