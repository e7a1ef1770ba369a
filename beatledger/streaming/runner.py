"""Run streaming queries that can be stopped at any point and resumed with exactly-once output.

Each stream stores its checkpoint in `<root>/progress`, next to its output, so checkpoints and
outputs from different runs cannot be mixed up. Restarting a job on the same root resumes it.
"""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from beatledger.plans.hints import get_shuffle_partitions
from beatledger.session import is_local, session_settings
from beatledger.sources.commits import Snapshot
from beatledger.sources.inbox import Inbox

BatchWriter = Callable[[DataFrame, Snapshot], None]

# These streams never evict state, so store it on disk rather than on the executor heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_snapshot_stream(
    stream: DataFrame,
    inbox: Inbox,
    root: str,
    write_batch: BatchWriter,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start `stream`, committing the output staged by `write_batch` as one snapshot per batch.

    Spark may replay the last batch after a restart. Writes are idempotent: a batch whose
    snapshot is already committed under `root` is not applied again.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        snapshot = Snapshot(stream.sparkSession, root)
        if batch_id > snapshot.batch_id:
            write_batch(batch, snapshot)
            snapshot.commit(batch_id)
        elif batch_id == snapshot.batch_id:
            # Stateful operators commit their state only when the batch is fully consumed.
            batch.write.format("noop").mode("overwrite").save()
        else:
            raise RuntimeError(
                f"the stream's progress in {root} is older than its output"
            )

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    with _state_settings(stream.sparkSession):
        return writer.trigger(**inbox.trigger).start(
            checkpointLocation=f"{root}/progress"
        )


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all `queries` to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def _state_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that applies the state settings a stream inherits at startup."""
    settings = {
        name: spark.conf.get(name, default) for name, default in _STATE_DEFAULTS.items()
    }
    if is_local(spark):
        # Every state partition writes files in every batch, so cap at one per core in local mode.
        n_partitions = min(
            get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        )
        settings["spark.sql.shuffle.partitions"] = str(n_partitions)
    return session_settings(spark, settings)
