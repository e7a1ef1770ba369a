"""Merge-on-read datasets, updated by appending layers instead of rewriting data.

A dataset's first directory is its base layer. Each later directory is a delta layer with only the
rows that one commit upserted or deleted. A layer has at most one row per key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from beatledger.operators.aggregates import latest_by
from beatledger.sources.commits import Snapshot
from beatledger.sources.files import folder_bytes, list_names

TOMBSTONE_COLUMN = "_removed"
RANGE_BYTES_SETTING = "spark.beatledger.rangeBytes"
DEFAULT_RANGE_BYTES = 128 * 1024 * 1024

_COMMIT_COLUMN = "_commit"


def get_range_bytes(spark: SparkSession) -> int:
    """Return the target size in bytes of a range, the unit of reads and compaction."""
    return int(spark.conf.get(RANGE_BYTES_SETTING, str(DEFAULT_RANGE_BYTES)))


def add_layer(
    snapshot: Snapshot, df: DataFrame, divide_by: str, prefix: str = ""
) -> list[str]:
    """Stage `df` as a new layer partitioned by `divide_by`, and return the affected dataset names.

    Each partition goes to the dataset named `<prefix><partition value>`. A row is upserted by key,
    or deletes its key if the optional `TOMBSTONE_COLUMN` is true.
    """
    if TOMBSTONE_COLUMN not in df.columns:
        df = df.withColumn(TOMBSTONE_COLUMN, lit(False))
    path = snapshot.new_path(f"{prefix}layer")
    df.withColumn(_COMMIT_COLUMN, lit(snapshot.version + 1)).write.parquet(
        path, partitionBy=divide_by
    )
    datasets = []
    for partition_dir in list_names(snapshot.spark, path):
        datasets.append(prefix + partition_dir.removeprefix(f"{divide_by}="))
        snapshot.assign(
            datasets[-1], [*snapshot.paths(datasets[-1]), f"{path}/{partition_dir}"]
        )
    return datasets


def read_latest_rows(
    snapshot: Snapshot,
    datasets: Sequence[str],
    schema: str,
    keys: Sequence[str],
    key_filter: DataFrame | None = None,
) -> DataFrame:
    """Read the latest row per key in `datasets`, optionally limited to keys matching `key_filter`.

    Keys must not be null. Only the delta layers are deduplicated. Superseded base rows are removed
    by an anti join, which shuffles the base layers only if the deltas are too large to broadcast.
    """

    def read_layers(paths: list[str]) -> DataFrame:
        source = snapshot.spark.read.schema(
            f"{schema}, {TOMBSTONE_COLUMN} boolean, {_COMMIT_COLUMN} int"
        )
        source = source.option("recursiveFileLookup", True).parquet(*paths)
        return (
            source
            if key_filter is None
            else source.join(key_filter, key_filter.columns, "left_semi")
        )

    empty_df = snapshot.read(schema)
    layer_paths = [paths for name in datasets if (paths := snapshot.paths(name))]
    if not layer_paths:
        return empty_df
    df = read_layers([paths[0] for paths in layer_paths])
    if delta_paths := [path for paths in layer_paths for path in paths[1:]]:
        delta_df = read_layers(delta_paths)
        unchanged_df = df.join(delta_df, list(keys), "left_anti")
        if any(len(paths) > 2 for paths in layer_paths):
            delta_df = latest_by(delta_df, keys, [_COMMIT_COLUMN])
        df = unchanged_df.unionByName(delta_df)
    return df.filter(~col(TOMBSTONE_COLUMN)).select(*empty_df.columns)


def get_layer_sizes(snapshot: Snapshot, dataset: str) -> list[int]:
    """Return the size in bytes of each layer, starting with the base."""
    return [folder_bytes(snapshot.spark, path) for path in snapshot.paths(dataset)]
