"""Represent stored rows and change messages as incident versions.

A version has the incident columns plus `update_id` and `deleted`. Versions are ordered by event
time, never by arrival time. A stored row has a null `update_id`, so it sorts before messages with
the same timestamp.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct

from beatledger.functions.text import name_key, fill_null_key
from beatledger.operators.aggregates import latest_by
from beatledger.plans.hints import broadcast_if_small
from beatledger.plans.lineage import checkpointed

VERSION_ORDER = ("updated_at", "update_id")
VERSION_COLUMNS = ("incident_id", *VERSION_ORDER, "deleted")


def records_to_versions(records: DataFrame) -> DataFrame:
    """Convert incident table rows to versions."""
    return records.withColumns(
        {"update_id": lit(None).cast("bigint"), "deleted": lit(False)}
    )


def updates_to_versions(updates: DataFrame) -> DataFrame:
    """Convert change messages to versions. Every non-delete message carries the full row."""
    return updates.withColumn("deleted", col("change_kind") == "delete").drop(
        "change_kind"
    )


def union_versions(
    records: DataFrame, updates: DataFrame, *value_cols: Column | str
) -> DataFrame:
    """Union stored rows with deduplicated messages, keeping the version columns and `value_cols`."""
    messages = (
        updates_to_versions(updates).select(*VERSION_COLUMNS, *value_cols).distinct()
    )
    return (
        records_to_versions(records)
        .select(*VERSION_COLUMNS, *value_cols)
        .unionByName(messages)
    )


def get_changed_incident_ids(updates: DataFrame) -> DataFrame:
    """Return the feed's distinct `incident_id`s, used to avoid shuffling unchanged stored rows."""
    return broadcast_if_small(checkpointed(updates.select("incident_id").distinct()))


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each incident."""
    return latest_by(versions, ["incident_id"], VERSION_ORDER)


def filter_newer_versions(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Keep `incoming` versions that are newer than the `existing` one or belong to a new incident.

    Both inputs must have one row per incident. The superseded row is added as the struct `replaced`.
    """
    replaced = existing.select(
        "incident_id", struct(*existing.columns).alias("replaced")
    )
    is_newer = struct(*VERSION_ORDER) > struct(
        *(f"replaced.{name}" for name in VERSION_ORDER)
    )
    return incoming.join(replaced, "incident_id", "left").filter(is_newer)


def type_key() -> Column:
    """Build the `type_key` column, using `NONE` for missing types so every incident is counted."""
    return fill_null_key(name_key("primary_type")).alias("type_key")
