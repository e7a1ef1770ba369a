"""Working directories on storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from beatledger.session import is_local
from beatledger.sources.files import get_fs_and_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Only a local session may leave it unset, and then gets a temporary folder until it ends.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="beatledger-")
        file_system, hadoop_path = get_fs_and_path(spark, folder)
        file_system.deleteOnExit(hadoop_path)
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def new_session_path(spark: SparkSession, name: str) -> str:
    """Return a unique path for data that lazy DataFrames may read until the application exits."""
    file_system, folder = _make_folder(spark)
    file_system.deleteOnExit(folder)
    return f"{folder.toString()}/{name}"


@contextmanager
def temporary_path(spark: SparkSession, name: str) -> Iterator[str]:
    """Yield a unique path that is deleted when the `with` block exits."""
    file_system, folder = _make_folder(spark)
    try:
        yield f"{folder.toString()}/{name}"
    finally:
        file_system.delete(folder, True)


def _make_folder(spark: SparkSession):
    file_system, folder = get_fs_and_path(
        spark, f"{get_shared_folder(spark)}/beatledger-{uuid.uuid4().hex}"
    )
    file_system.mkdirs(folder)
    return file_system, folder
