"""Helpers for running this package's Arrow and NumPy functions inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from beatledger.plans.shipping import ship_package

Batches = Iterator[pa.RecordBatch]


def map_batches(
    rows: DataFrame, step: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """Stream each partition of `rows` through `step`."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(step, from_arrow_schema(schema))


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    step: Callable[[pa.Table], pa.RecordBatch],
    schema: pa.Schema,
) -> DataFrame:
    """Apply `step` to each group. The caller must ensure that group sizes are bounded."""
    ship_package(rows.sparkSession)

    def apply(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([step(group)])

    return rows.groupBy(*keys).applyInArrow(apply, from_arrow_schema(schema))


def rows_to_batch(rows: Iterable[Sequence], schema: pa.Schema) -> pa.RecordBatch:
    """Convert row tuples to a single Arrow record batch."""
    columns = list(zip(*rows)) or [()] * len(schema)
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def split_batches_by_size(
    batches: Batches, column: str, max_bytes: int = 1 << 20
) -> Batches:
    """Split batches into slices with about `max_bytes` of `column` each, to bound memory usage."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        starts = np.flatnonzero(np.diff(np.cumsum(sizes) // max_bytes, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()
