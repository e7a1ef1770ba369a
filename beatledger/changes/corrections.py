"""Convert new incident versions into signed deltas for saved counts.

A *ledger* is a state table holding each incident's current version and the values it is counted
under. A newer version retracts the old values from the counts and adds its own. Any other version
is ignored, so applying a message is idempotent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, stack, struct, when

from beatledger.changes.versions import get_latest_versions, filter_newer_versions
from beatledger.functions.text import as_column
from beatledger.plans.hints import broadcast_if_small
from beatledger.plans.lineage import checkpointed
from beatledger.sources.commits import Snapshot
from beatledger.sources.keyed import KeyedTable


def define_ledger(value_schema: str) -> KeyedTable:
    """Define a ledger with the version columns plus those in the DDL string `value_schema`."""
    version_schema = "incident_id bigint, updated_at timestamp_ntz, update_id bigint, deleted boolean"
    return KeyedTable(
        "ledger", f"{version_schema}, {value_schema}", ("incident_id",), "incident_id"
    )


def get_versions_to_upsert(
    snapshot: Snapshot, ledger: KeyedTable, versions: DataFrame
) -> DataFrame:
    """Return each incident's latest version if it is new or supersedes the ledger row, `replaced`."""
    incoming = checkpointed(get_latest_versions(versions))
    existing = ledger.read(
        snapshot, only=broadcast_if_small(incoming.select("incident_id"))
    )
    return checkpointed(filter_newer_versions(incoming, existing))


def upsert_versions(
    snapshot: Snapshot, ledger: KeyedTable, versions: DataFrame
) -> DataFrame:
    """Stage an upsert of the newer `versions` into `ledger`, and return the deltas as signed rows."""
    upserts = get_versions_to_upsert(snapshot, ledger, versions)
    ledger.merge(snapshot, upserts.drop("replaced"))
    return explode_signed_rows(
        upserts, "replaced", struct(*upserts.select("replaced.*").columns)
    )


def explode_signed_rows(
    changes: DataFrame, old: Column | str, new: Column | str, *keep_cols: str
) -> DataFrame:
    """Explode two version structs into rows, with `sign` -1 for `old` and +1 for `new`.

    Null and deleted versions are not counted, so they produce no row.
    """
    stacked = stack(lit(2), lit(-1), as_column(old), lit(1), as_column(new))
    return (
        changes.select(*keep_cols, stacked.alias("sign", "version"))
        .filter(~col("version.deleted"))
        .select(*keep_cols, "sign", "version.*")
    )


def sum_signed_rows(signed_rows: DataFrame, *keys: str) -> DataFrame:
    """Aggregate signed rows by `keys` into the net change in incidents (`n`) and `arrests`."""
    sign_if_arrest = when(col("arrest"), col("sign")).otherwise(0)
    return signed_rows.groupBy(*keys).agg(
        F.sum("sign").alias("n"), F.sum(sign_if_arrest).alias("arrests")
    )
