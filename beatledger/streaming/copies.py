"""Streaming deduplication that tolerates skew from heavily duplicated rows."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame


def deduplicate_stream(stream: DataFrame, dedup_key: Column) -> DataFrame:
    """Keep the first row for each `dedup_key`. Only the key is held in the state store.

    Streaming `dropDuplicates` does no partial aggregation before its shuffle, so a row duplicated
    millions of times would send all its duplicates to one task. To avoid this skew, each task
    first deduplicates every Arrow batch that it reads.
    """

    # Nested so that it is pickled by value and executors do not need this package.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    partially_deduped = stream.mapInArrow(deduplicate_batches, stream.schema)
    return (
        partially_deduped.withColumn("identity", dedup_key)
        .dropDuplicates(["identity"])
        .drop("identity")
    )
