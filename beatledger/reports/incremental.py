"""Crime type totals, updated incrementally from new files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_extract, spark_partition_id, xxhash64

from beatledger.operators.aggregates import count_by, sum_by_key, union_all
from beatledger.plans.lineage import checkpointed
from beatledger.reports.keys import with_line_keys
from beatledger.sources.commits import Snapshot, load_existing_snapshot
from beatledger.sources.count_files import read_counts, write_counts
from beatledger.sources.inbox import Inbox
from beatledger.sources.tables import write_table
from beatledger.sources.text import with_source_file
from beatledger.sources.workspace import temporary_path
from beatledger.streaming.runner import start_snapshot_stream, await_queries

_TOTALS = "totals"
_COUNTED_FILES = "counted_files"


def update_type_totals(spark: SparkSession, inbox: str, root: str) -> None:
    """Add the counts from unprocessed files in `inbox` to the totals under `root`.

    The updated totals and the log of processed files are committed atomically. A run with no
    new files is a no-op, and an interrupted run is completed by the next one.
    """
    source = Inbox(inbox)
    lines = with_source_file(source.lines(spark)).withColumnRenamed(
        "source_file", "path"
    )
    await_queries(start_snapshot_stream(lines, source, root, _count_new_files))


def read_type_totals(spark: SparkSession, root: str) -> DataFrame:
    """Read the totals (`key`, `n`) across all files processed so far."""
    (path,) = load_existing_snapshot(spark, root).paths(_TOTALS)
    return read_counts(spark, path)


def read_counted_files(spark: SparkSession, root: str) -> DataFrame:
    """Read the per-file counts (`path`, `key`, `n`). Lines without a type have a null key."""
    return Snapshot(spark, root).read(
        "path string, key string, n bigint", _COUNTED_FILES
    )


def replay_deliveries(lines: DataFrame, root: str, num_runs: int = 2) -> DataFrame:
    """Replay archived `lines` by file, in name order, as `num_runs` incremental updates of `root`.

    Returns one row per `source_file` and `key`, with the line count `added` by that file and the
    running `total` up to and including it.
    """
    spark = lines.sparkSession
    # Write each file as a directory to allow parallel writes, and hash its name to be path-safe.
    delivery = xxhash64("source_file").cast("string").alias("delivery")
    files = (
        lines.select("source_file")
        .distinct()
        .repartitionByRange(num_runs, "source_file")
    )
    files = checkpointed(
        files.select("source_file", delivery, spark_partition_id().alias("run"))
    )
    file_ranges = (
        files.groupBy("run").agg(F.min("source_file"), F.max("source_file")).collect()
    )
    with temporary_path(spark, "inbox") as inbox:
        for _, first_file, last_file in sorted(file_ranges):
            batch = lines.filter(col("source_file").between(first_file, last_file))
            writer = batch.select("line", delivery).write.partitionBy("delivery")
            writer.mode("append").text(inbox)
            update_type_totals(spark, inbox, root)

    file_counts = (
        read_counted_files(spark, root)
        .filter(col("key").isNotNull())
        .groupBy(
            regexp_extract("path", "delivery=(-?[0-9]+)/[^/]+$", 1).alias("delivery"),
            "key",
        )
        .agg(F.sum("n").alias("added"))
        .join(files, "delivery")
    )
    running_total = F.sum("added").over(
        Window.partitionBy("key").orderBy("source_file")
    )
    return file_counts.select(
        "source_file", "key", "added", running_total.alias("total")
    )


def _count_new_files(lines: DataFrame, snapshot: Snapshot) -> None:
    keyed_lines = with_line_keys(lines, ["type"]).withColumnRenamed("type_key", "key")
    file_counts = write_table(
        count_by(keyed_lines, ["path", "key"]), snapshot.extend(_COUNTED_FILES)
    )
    previous_totals = [
        read_counts(snapshot.spark, path) for path in snapshot.paths(_TOTALS)
    ]
    totals = sum_by_key(
        union_all([*previous_totals, file_counts.filter(col("key").isNotNull())])
    )
    write_counts(totals, snapshot.replace(_TOTALS), single_file=False)
