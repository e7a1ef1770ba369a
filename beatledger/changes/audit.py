"""Audit each change message against the incident's state when the message arrived."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, isnull, struct, to_json, when

from beatledger.changes.versions import VERSION_ORDER
from beatledger.functions.text import fingerprint
from beatledger.operators.aggregates import count_by, union_all
from beatledger.operators.ordered import scan_groups, slice_groups
from beatledger.plans.hints import broadcast_if_small
from beatledger.plans.lineage import written
from beatledger.schemas import INCIDENT_COLUMNS

_INCIDENT_KEY = ["incident_id"]
_ARRIVAL_ORDER = ["received_at", "update_id"]


def audit_feed(records: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each message with its `deliveries` count, `held_update_id` and audit `finding`.

    `held_update_id` identifies the latest version among the stored row and earlier messages. The
    finding is the first match among `stale`, `unknown_incident`, `after_delete`, `repeated_insert`,
    `no_change` and `ok`. Any change kind other than insert or delete is treated as an update.
    """
    values = (
        col(name).cast("string") for name in INCIDENT_COLUMNS if name != "updated_at"
    )
    content_hash = fingerprint(to_json(array(*values))).alias("content")
    messages = written(
        count_by(
            updates,
            [
                *_INCIDENT_KEY,
                *_ARRIVAL_ORDER,
                "updated_at",
                "change_kind",
                content_hash,
            ],
        )
    )
    stored = records.join(
        broadcast_if_small(messages.select(_INCIDENT_KEY)), _INCIDENT_KEY, "left_semi"
    )
    # Stored rows have a null `received_at`, so they sort first.
    versions = union_all(
        [messages, stored.select(*_INCIDENT_KEY, "updated_at", content_hash)]
    ).withColumn("version", struct(*VERSION_ORDER, "change_kind", "content"))
    with_prior_version = scan_groups(
        slice_groups(versions, _INCIDENT_KEY, _ARRIVAL_ORDER),
        _INCIDENT_KEY,
        _ARRIVAL_ORDER,
        peaks={"held": "version"},
    )
    kind = col("change_kind")
    finding = (
        when(col("held") > col("version"), "stale")
        .when(
            isnull("held"), when(kind == "insert", "ok").otherwise("unknown_incident")
        )
        .when(col("held.change_kind") == "delete", "after_delete")
        .when(kind == "insert", "repeated_insert")
        .when((kind != "delete") & (col("content") == col("held.content")), "no_change")
        .otherwise("ok")
    )
    return with_prior_version.filter(kind.isNotNull()).select(
        "update_id",
        "incident_id",
        col("n").alias("deliveries"),
        col("held.update_id").alias("held_update_id"),
        finding.alias("finding"),
    )
