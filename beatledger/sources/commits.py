"""Atomic commits for jobs that repeatedly write to the same directory.

Plain Parquet and text directories cannot be updated atomically. Each run therefore writes only new
directories under `<root>/data`, then adds a versioned manifest to `<root>/commits` listing the
directories in each dataset. Readers use the latest manifest. A run that stops before publishing
its manifest has no visible effect and is safe to retry.
"""

import json
import uuid
from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession

from beatledger.sources.files import (
    create_small_file,
    exists,
    list_names,
    read_small_file,
)
from beatledger.sources.tables import create_small_dataframe


class Snapshot:
    """The latest committed datasets under `root`, plus the changes staged for the next commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.version = self._find_latest_version()
        manifest = {}
        if self.version:
            manifest = json.loads(
                read_small_file(spark, self._manifest_path(self.version))
            )
        self.batch_id: int = manifest.get("batch_id", -1)
        self._datasets: dict[str, list[str]] = manifest.get("datasets", {})

    @property
    def datasets(self) -> list[str]:
        """The names of the datasets with at least one directory."""
        return [name for name, dirs in sorted(self._datasets.items()) if dirs]

    def paths(self, *datasets: str) -> list[str]:
        """Return the directory paths of `datasets`, oldest first within each dataset."""
        relative_paths = (
            path for name in datasets for path in self._datasets.get(name, [])
        )
        return [f"{self.root}/data/{path}" for path in relative_paths]

    def read(self, schema: str, *datasets: str) -> DataFrame:
        """Read Parquet `datasets`, returning an empty DataFrame if nothing has been written yet."""
        paths = self.paths(*datasets)
        if not paths:
            return create_small_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def new_path(self, label: str) -> str:
        """Return a unique path. Data written there is not visible until the path is assigned."""
        return (
            f"{self.root}/data/{self.version + 1:08d}-{label}-{uuid.uuid4().hex[:12]}"
        )

    def assign(self, dataset: str, paths: list[str]) -> None:
        """Stage `paths`, each at or under a `new_path` result, as the full contents of `dataset`."""
        self._datasets[dataset] = [
            path.removeprefix(f"{self.root}/data/") for path in paths
        ]

    def replace(self, dataset: str) -> str:
        """Stage a new directory that overwrites `dataset`, and return its path for writing."""
        path = self.new_path(dataset)
        self.assign(dataset, [path])
        return path

    def extend(self, dataset: str) -> str:
        """Stage a new directory that appends to `dataset`, and return its path for writing."""
        path = self.new_path(dataset)
        self.assign(dataset, [*self.paths(dataset), path])
        return path

    def commit(self, batch_id: int | None = None) -> None:
        """Publish the staged changes, recording the completed micro-batch's ID if given.

        Raises `FileExistsError` if another writer has committed since this snapshot was taken.
        """
        self.version += 1
        if batch_id is not None:
            self.batch_id = batch_id
        manifest = json.dumps(
            {"batch_id": self.batch_id, "datasets": self._datasets}, indent=2
        )
        create_small_file(
            self.spark, self._manifest_path(self.version), manifest.encode()
        )

    def retired_paths(self) -> list[str]:
        """List unreferenced paths from previous or aborted runs that a retention job may delete."""
        referenced = {path for paths in self._datasets.values() for path in paths}
        referenced_parents = {path.split("/")[0] for path in referenced} - referenced
        candidates = []
        for name in list_names(self.spark, f"{self.root}/data"):
            if name in referenced_parents:
                subdirs = list_names(self.spark, f"{self.root}/data/{name}")
                candidates += (f"{name}/{subdir}" for subdir in subdirs)
            elif int(name.split("-")[0]) <= self.version:
                candidates.append(name)
        return [
            f"{self.root}/data/{path}" for path in candidates if path not in referenced
        ]

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/commits/{version:08d}.json"

    def _find_latest_version(self) -> int:
        """Find the latest version by exponential search, or return 0 if there are no commits.

        Versions are contiguous, so there is no need to list a long-running stream's manifests.
        """

        def is_missing(version: int) -> bool:
            return not exists(self.spark, self._manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)


def load_snapshot_or_empty(spark: SparkSession, root: str) -> Snapshot:
    """Return an empty snapshot for `root`, raising `FileExistsError` if it already has commits."""
    snapshot = Snapshot(spark, root)
    if snapshot.version:
        raise FileExistsError(f"{root} already holds committed output")
    return snapshot


def load_existing_snapshot(spark: SparkSession, root: str) -> Snapshot:
    """Load the latest snapshot of `root`, raising `FileNotFoundError` if it has no commits."""
    snapshot = Snapshot(spark, root)
    if not snapshot.version:
        raise FileNotFoundError(f"{root} holds no committed output")
    return snapshot
