"""Replay archived tables as input files in their original delivery format.

The file-based jobs and streaming queries read from an inbox. To run them on historical data stored
in tables, the rows are written back to files, unchanged, in the shared working directory.
"""

import math
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from beatledger.sources.files import list_names, get_fs_and_path
from beatledger.sources.inbox import Inbox
from beatledger.sources.text import write_lines
from beatledger.sources.workspace import temporary_path

REPLAY_BATCHES = 3


@contextmanager
def as_text_files(lines: DataFrame) -> Iterator[str]:
    """Yield a temporary directory of text files containing the `line` column of `lines`."""
    with temporary_path(lines.sparkSession, "export") as path:
        write_lines(lines, path)
        yield path


@contextmanager
def as_report_root(count_lines: DataFrame) -> Iterator[str]:
    """Yield a temporary report root with the `line` column as text, partitioned by `report`."""
    with temporary_path(count_lines.sparkSession, "saved") as path:
        count_lines.select("report", "line").write.partitionBy("report").text(path)
        yield path


@contextmanager
def as_line_inbox(lines: DataFrame, batches: int = REPLAY_BATCHES) -> Iterator[Inbox]:
    """Yield an inbox of text files to be streamed in `batches` micro-batches."""
    if lines.rdd.getNumPartitions() < batches * (batches - 1):
        lines = lines.repartition(batches * (batches - 1))
    with as_text_files(lines) as path:
        yield _create_ordered_inbox(lines.sparkSession, path, batches)


@contextmanager
def as_feed_inbox(updates: DataFrame, batches: int = REPLAY_BATCHES) -> Iterator[Inbox]:
    """Yield a feed inbox to be streamed in `batches` micro-batches, ordered by `received_at`."""
    spark = updates.sparkSession
    num_files = batches * max(updates.rdd.getNumPartitions(), 1)
    with temporary_path(spark, "inbox") as path:
        updates.repartitionByRange(num_files, "received_at", "update_id").write.parquet(
            path
        )
        yield _create_ordered_inbox(spark, path, batches)


def _create_ordered_inbox(spark: SparkSession, path: str, batches: int) -> Inbox:
    """Create an inbox with file mtimes one second apart, as streams read the oldest file first."""
    file_names = list_names(spark, path)
    for mtime_seconds, file_name in enumerate(
        file_names, start=int(time.time()) - len(file_names)
    ):
        file_system, file_path = get_fs_and_path(spark, f"{path}/{file_name}")
        file_system.setTimes(file_path, mtime_seconds * 1000, -1)
    return Inbox(path, files_per_batch=math.ceil(len(file_names) / batches))
