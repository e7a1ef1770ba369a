"""Package distribution for the few steps that run this package's Python code on executors."""

import io
import uuid
import weakref
import zipfile
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from beatledger.sources.files import create_small_file
from beatledger.sources.workspace import new_session_path

_shipped_contexts = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship the package to executors as a zip in the shared directory, once per SparkContext."""
    sc = spark.sparkContext
    if sc not in _shipped_contexts:
        path = new_session_path(spark, f"beatledger-{uuid.uuid4().hex}.zip")
        create_small_file(spark, path, _zip_package())
        sc.addPyFile(path)
        _shipped_contexts.add(sc)


@cache
def _zip_package() -> bytes:
    def add_directory(directory: Traversable, prefix: str) -> None:
        for entry in directory.iterdir():
            if entry.is_dir():
                add_directory(entry, f"{prefix}/{entry.name}")
            elif entry.name.endswith(".py"):
                archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        add_directory(resources.files("beatledger"), "beatledger")
    return buffer.getvalue()
