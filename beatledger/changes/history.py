"""Incident version history (SCD Type 2) and crime-type reclassifications."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit, struct, when

from beatledger.changes.versions import (
    VERSION_ORDER,
    union_versions,
    get_changed_incident_ids,
    type_key,
)
from beatledger.operators.ordered import scan_groups, slice_groups
from beatledger.sources.files import resolve_save_mode
from beatledger.sources.tables import write_table

TRACKED_COLUMNS = ("primary_type", "location_type", "arrest", "district_id")
_INCIDENT_KEY = ["incident_id"]


def build_incident_history(records: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per incident state and its validity period.

    The state consists of `deleted` and the `TRACKED_COLUMNS`. A version that changes none of them
    does not start a new period, so redelivered and replayed messages add no rows.
    """
    tracked_cols = (
        when(~col("deleted"), col(name)).alias(name) for name in TRACKED_COLUMNS
    )
    versions = slice_groups(
        union_versions(records, updates, *tracked_cols), _INCIDENT_KEY, VERSION_ORDER
    )
    versions = versions.withColumn("state", struct("deleted", *TRACKED_COLUMNS))
    with_previous = scan_groups(
        versions, _INCIDENT_KEY, VERSION_ORDER, before={"previous": "state"}
    )
    periods = scan_groups(
        with_previous.filter(~col("state").eqNullSafe(col("previous"))),
        _INCIDENT_KEY,
        VERSION_ORDER,
        totals={"version_no": lit(1)},
        after={"valid_to": "updated_at"},
    )
    return periods.select(
        "incident_id",
        col("version_no").cast("int"),
        "state.*",
        col("updated_at").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def write_history(records: DataFrame, updates: DataFrame, path: str) -> DataFrame:
    """Rebuild the history table at `path` from the stored rows and the full change feed."""
    mode = resolve_save_mode(records.sparkSession, path, replace=True)
    return write_table(build_incident_history(records, updates), path, mode)


def count_reclassifications(records: DataFrame, updates: DataFrame) -> DataFrame:
    """Count transitions (`moves`) and distinct `incidents` per `from_type` and `to_type`.

    Deletes are ignored, so an incident reinserted with a different type counts as reclassified.
    """
    records = records.join(
        get_changed_incident_ids(updates), "incident_id", "left_semi"
    )
    versions = union_versions(records, updates, type_key()).filter(~col("deleted"))
    transitions = scan_groups(
        slice_groups(versions, _INCIDENT_KEY, VERSION_ORDER),
        _INCIDENT_KEY,
        VERSION_ORDER,
        before={"from_type": "type_key"},
    )
    return (
        transitions.filter(col("from_type") != col("type_key"))
        .groupBy("from_type", col("type_key").alias("to_type"))
        .agg(
            count("*").alias("moves"), count_distinct("incident_id").alias("incidents")
        )
    )
