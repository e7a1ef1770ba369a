"""File utilities for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession

# Matches Spark output: part files and Hive-style `column=value` partition directories.
_OUTPUT_NAME = re.compile(r"part-\d+.*|\w+=.*")


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its scheme."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether `directory` has a `_SUCCESS` marker, which Spark writes last."""
    return exists(spark, f"{directory}/_SUCCESS")


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted non-hidden names in `directory`, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def folder_bytes(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files under `directory`, recursively."""
    fs, hadoop_path = get_fs_and_path(spark, directory)
    return fs.getContentSummary(hadoop_path).getLength()


def read_small_file(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_small_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a new file at `path` by writing a temporary file and renaming it."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    _, temp_path = get_fs_and_path(
        spark, f"{hadoop_path.getParent().toString()}/_{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} already exists")


def require_complete(spark: SparkSession, directory: str) -> None:
    """Raise `FileNotFoundError` if `directory` has no `_SUCCESS` marker."""
    if not is_complete(spark, directory):
        raise FileNotFoundError(f"{directory} holds no finished result")


def require_not_exists(spark: SparkSession, output: str) -> None:
    """Fail fast if `output` exists; Spark would only detect it after scanning the input."""
    if exists(spark, output):
        raise FileExistsError(f"output folder {output} already exists")


def resolve_save_mode(
    spark: SparkSession, output: str, replace: bool, sources: Iterable[str] = ()
) -> str:
    """Validate that `output` is safe to write and return the save mode.

    Only previous job output may be overwritten. A directory is rejected if it contains one of
    the job's own `sources` or any files that do not look like Spark output.
    """
    if not replace:
        require_not_exists(spark, output)
        return "errorifexists"
    prefix = qualify_path(spark, output).rstrip("/") + "/"
    for source in sources:
        if f"{qualify_path(spark, source)}/".startswith(prefix):
            raise ValueError(f"replacing {output} would destroy the input {source}")
    for name in list_names(spark, output):
        if not _OUTPUT_NAME.fullmatch(name):
            raise FileExistsError(
                f"{output} holds {name}, which is not the output of a job"
            )
    return "overwrite"
