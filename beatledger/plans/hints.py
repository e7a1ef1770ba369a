"""Optimizer hints for controlling predicate pushdown and broadcast joins."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, octet_length

BROADCAST_BYTES_SETTING = "spark.beatledger.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace `columns`, evaluating each once per row regardless of downstream filters.

    Catalyst pushes a filter below a projection by inlining the projected expression, so an
    expensive `split` would be re-evaluated for every predicate on its result. Wrapping the
    column in a generator blocks the pushdown.
    """
    df = df.withColumns(columns)
    for name in columns:
        df = df.withColumn(name, expr(f"explode(array(`{name}`))"))
    return df


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def estimate_row_bytes(df: DataFrame) -> int:
    """Estimate the size of a flat row in a join hash table, excluding variable-length data."""
    return 8 * (len(df.columns) + 2)


def fits_broadcast(df: DataFrame) -> bool:
    """Scan a DataFrame with a flat schema to check whether it fits the broadcast threshold."""
    varlen_cols = [name for name, dtype in df.dtypes if dtype in ("string", "binary")]
    num_rows, *col_bytes = df.agg(
        count("*"), *map(F.sum, map(octet_length, varlen_cols))
    ).first()
    total_bytes = num_rows * estimate_row_bytes(df) + sum(filter(None, col_bytes))
    return total_bytes <= get_broadcast_threshold(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a checkpointed DataFrame if it fits. Larger ones are shuffled."""
    return broadcast(df) if fits_broadcast(df) else df


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
