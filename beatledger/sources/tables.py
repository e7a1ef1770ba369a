"""Readers and writers for the Parquet tables in a data directory."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from beatledger.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, a file or a directory, with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def write_table(
    df: DataFrame, path: str, mode: str = "errorifexists", divide_by: str | None = None
) -> DataFrame:
    """Write `df` as a Parquet table and return a DataFrame that reads from it.

    `divide_by` is an optional partition column. The write does not shuffle, so if rows are spread
    thinly across many tasks, rebalance them first to avoid producing many small files.
    """
    df.write.parquet(path, mode, partitionBy=divide_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
