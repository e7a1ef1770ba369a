"""Lineage truncation and caching helpers that tolerate executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from beatledger.sources.tables import write_table
from beatledger.sources.workspace import new_session_path, get_shared_folder


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared checkpoint directory for downstream reuse."""
    get_shared_folder(rows.sparkSession)
    # A checkpoint keeps its source's expression IDs, so the optimizer can confuse the two in a
    # later union or join. Renaming the columns and restoring their names assigns new IDs.
    temp_names = (f"_c{index}" for index in range(len(rows.columns)))
    return rows.toDF(*temp_names).checkpoint().toDF(*rows.columns)


def written(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a Parquet table.

    Prefer this to `checkpointed` for large results that are read many times. A table requires
    a commit, but is several times faster to read and gives the optimizer accurate size statistics.
    """
    return write_table(rows, new_session_path(rows.sparkSession, "step"))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the `with` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
