"""Readers and writers for text files with one record per line."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col


def read_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read the files at `path` into a `line` column, including headers and blank lines.

    A path can be a file, a directory or a glob. Compression is inferred from the file extension.
    """
    return spark.read.text(path if isinstance(path, str) else list(path)).toDF("line")


def with_source_file(lines: DataFrame) -> DataFrame:
    """Add each line's file path as `source_file`. `lines` must come directly from a file source."""
    return lines.withColumn("source_file", col("_metadata.file_path"))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the `line` column verbatim to a new directory of text files, without a shuffle."""
    lines.select("line").write.text(path)
