"""Incrementally refresh the four saved reports from the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace

from beatledger.changes.corrections import define_ledger, upsert_versions
from beatledger.changes.versions import (
    VERSION_COLUMNS,
    updates_to_versions,
    records_to_versions,
)
from beatledger.operators.aggregates import align_counts, sum_by_key
from beatledger.plans.concurrency import run_concurrently
from beatledger.reports.keys import (
    unpivot_report_keys,
    count_named_columns,
    key_columns,
    with_column_keys,
)
from beatledger.sources.commits import load_existing_snapshot, load_snapshot_or_empty
from beatledger.sources.count_files import read_reports, write_reports

_LEDGER = define_ledger(", ".join(f"{column} string" for column in key_columns()))
_REPORTS = "reports"
_DIFFERENCES = "differences"

# Free-text keys may contain characters that a line-delimited file cannot store. These keys are
# lowercase, so the uppercase escape tokens cannot collide with them.
_KEY_ESCAPES = {"\n": "<LF>", "\r": "<CR>", "\N{BYTE ORDER MARK}": "<BOM>"}


def save_reports(records: DataFrame, root: str) -> None:
    """Compute the four reports from `records` and save them under a new `root`."""
    snapshot = load_snapshot_or_empty(records.sparkSession, root)
    run_concurrently(
        snapshot.spark,
        lambda: _LEDGER.merge(snapshot, _to_ledger_rows(records_to_versions(records))),
        lambda: _save_reports(count_named_columns(records), snapshot.replace(_REPORTS)),
    )
    snapshot.commit()


def refresh_reports(updates: DataFrame, root: str) -> DataFrame:
    """Incrementally apply `updates` to the reports saved under `root`.

    The deltas are written as signed count files and added to the reports in a single commit.
    Returns `n_before`, `delta` and `n_after` for every `report` and `key`. Messages already
    applied by an earlier run are ignored.
    """
    snapshot = load_existing_snapshot(updates.sparkSession, root)
    before = _load_reports(snapshot.spark, *snapshot.paths(_REPORTS))
    corrections = upsert_versions(
        snapshot, _LEDGER, _to_ledger_rows(updates_to_versions(updates))
    )
    signed_counts = unpivot_report_keys(corrections, keep=["sign"]).withColumnRenamed(
        "sign", "n"
    )
    deltas = _save_reports(
        _compute_net_totals(signed_counts), snapshot.replace(_DIFFERENCES)
    )
    after = _save_reports(
        _compute_net_totals(before.unionByName(deltas)), snapshot.replace(_REPORTS)
    )
    snapshot.commit()
    return align_counts(["report", "key"], n_before=before, delta=deltas, n_after=after)


def read_saved_reports(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest committed reports under `root` as `report`, `key` and `n`."""
    return _load_reports(spark, *load_existing_snapshot(spark, root).paths(_REPORTS))


def _to_ledger_rows(versions: DataFrame) -> DataFrame:
    return with_column_keys(versions).select(*VERSION_COLUMNS, *key_columns())


def _compute_net_totals(counts: DataFrame) -> DataFrame:
    return sum_by_key(counts, ["report", "key"]).filter(col("n") != 0)


def _save_reports(counts: DataFrame, path: str) -> DataFrame:
    write_reports(_replace_in_keys(counts, _KEY_ESCAPES), path, single_file=False)
    return _load_reports(counts.sparkSession, path)


def _load_reports(spark: SparkSession, path: str) -> DataFrame:
    unescape_map = {token: character for character, token in _KEY_ESCAPES.items()}
    return _replace_in_keys(read_reports(spark, path), unescape_map)


def _replace_in_keys(counts: DataFrame, replacements: dict[str, str]) -> DataFrame:
    key = col("key")
    for old, new in replacements.items():
        key = replace(key, lit(old), lit(new))
    return counts.withColumn("key", key)
