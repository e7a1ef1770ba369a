"""Store the incident table, partitioned by year, and merge change messages into it.

A narrow ledger tracks each incident's version and year, including for deleted incidents. This
makes merges idempotent and order-independent without scanning the year partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from beatledger.changes.corrections import define_ledger, get_versions_to_upsert
from beatledger.changes.versions import (
    VERSION_COLUMNS,
    updates_to_versions,
    records_to_versions,
)
from beatledger.operators.aggregates import union_all
from beatledger.plans.concurrency import run_concurrently
from beatledger.schemas import INCIDENT_COLUMNS, INCIDENT_SCHEMA
from beatledger.sources.commits import (
    Snapshot,
    load_existing_snapshot,
    load_snapshot_or_empty,
)
from beatledger.sources.layers import (
    TOMBSTONE_COLUMN,
    add_layer,
    read_latest_rows,
    get_layer_sizes,
    get_range_bytes,
)

UNDATED = "undated"

_LEDGER = define_ledger("division string")
_LEDGER_COLUMNS = (*VERSION_COLUMNS, "division")
_MAX_LAYERS = 256


def create_incident_table(records: DataFrame, root: str) -> None:
    """Write `records` as a new incident table under `root`."""
    snapshot = load_snapshot_or_empty(records.sparkSession, root)
    versions = records_to_versions(records).withColumn(
        "division", _year_partition_key()
    )
    run_concurrently(
        snapshot.spark,
        lambda: _LEDGER.merge(snapshot, versions.select(*_LEDGER_COLUMNS)),
        lambda: _append_to_year_partitions(
            snapshot, versions.select(*INCIDENT_COLUMNS, "division")
        ),
    )
    snapshot.commit()


def merge_updates(updates: DataFrame, root: str) -> None:
    """Merge change messages into the incident table under `root` in a single commit.

    Only the latest versions are written, plus a tombstone in each year partition that an incident
    is removed from. A partition is compacted once its changes exceed a quarter of its size. If no
    message is newer than the stored version, nothing is written.
    """
    snapshot = load_existing_snapshot(updates.sparkSession, root)
    versions = (
        updates_to_versions(updates)
        .drop("received_at")
        .withColumn("division", _year_partition_key())
    )
    newer_versions = get_versions_to_upsert(snapshot, _LEDGER, versions)
    if newer_versions.isEmpty():
        return
    upserts = newer_versions.filter("NOT deleted").select(*INCIDENT_COLUMNS, "division")
    tombstones = newer_versions.filter(
        "NOT replaced.deleted AND (deleted OR division != replaced.division)"
    ).select("incident_id", "replaced.division", lit(True).alias(TOMBSTONE_COLUMN))
    changes = union_all([upserts, tombstones]).fillna(False, TOMBSTONE_COLUMN)

    _LEDGER.merge(snapshot, newer_versions.select(*_LEDGER_COLUMNS))
    affected_years = _append_to_year_partitions(
        snapshot, changes.hint("rebalance", "division")
    )
    if years_to_compact := [
        year for year in affected_years if _needs_compaction(snapshot, year)
    ]:
        current_rows = _read_year_partitions(snapshot, years_to_compact)
        for year in years_to_compact:
            snapshot.assign(year, [])
        _append_to_year_partitions(snapshot, current_rows)
    snapshot.commit()


def read_incidents(
    spark: SparkSession, root: str, years: Sequence[int | str] | None = None
) -> DataFrame:
    """Read the incident table under `root`, optionally only `years`, which may include `UNDATED`."""
    snapshot = load_existing_snapshot(spark, root)
    if years is None:
        years = [
            name for name in snapshot.datasets if not name.startswith(_LEDGER.name)
        ]
    return _read_year_partitions(snapshot, list(map(str, years))).drop("division")


def _year_partition_key() -> Column:
    return coalesce(F.year("occurred_at").cast("string"), lit(UNDATED))


def _append_to_year_partitions(snapshot: Snapshot, df: DataFrame) -> list[str]:
    return add_layer(snapshot, df.withColumn("year", col("division")), divide_by="year")


def _read_year_partitions(snapshot: Snapshot, years: Sequence[str]) -> DataFrame:
    schema = f"{INCIDENT_SCHEMA}, division string"
    return read_latest_rows(snapshot, years, schema, ["incident_id", "division"])


def _needs_compaction(snapshot: Snapshot, year: str) -> bool:
    base_size, *delta_sizes = get_layer_sizes(snapshot, year)
    return (
        4 * sum(delta_sizes) > max(base_size, get_range_bytes(snapshot.spark))
        or len(delta_sizes) > _MAX_LAYERS
    )
