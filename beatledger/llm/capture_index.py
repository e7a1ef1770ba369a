"""Build a globally sorted index over many archives with an external merge sort.

Each archive yields a run of index entries sorted by URL key and time. All runs are range
partitioned on the same sampled boundaries, and one task per range merges its slices with a loser
tree; see Knuth, "The Art of Computer Programming", volume 3, section 5.4.1. One URL's captures can
span ranges, so a skewed URL cannot overload a task. If there are no archives, the index is empty.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    inline,
    last,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from beatledger.functions.numbers import zero_if_null, uniform
from beatledger.llm.steps import materialize
from beatledger.llm.tasks import Batches, rows_to_batch, map_batches, map_groups
from beatledger.llm.warc import CAPTURE_SCHEMA, read_archive_files
from beatledger.llm.warc_records import decode_archive, url_key
from beatledger.plans.hints import broadcast_if_small, get_shuffle_partitions
from beatledger.plans.lineage import checkpointed
from beatledger.plans.skew import lookup_join

# Ties on URL and capture time are broken by page ID (null as -1), then by archive and offset.
_SORT_COLUMNS = ("url_key", "captured_at", "tie", "archive", "offset")
_SAMPLES_PER_RANGE = 50
_ENTRY_SCHEMA = pa.schema(
    [
        *(field for field in CAPTURE_SCHEMA if field.name != "payload"),
        ("payload_bytes", pa.int64()),
        ("url_key", pa.string()),
        ("tie", pa.int64()),
        ("archive", pa.string()),
    ]
)
_RUN_SCHEMA = pa.schema(
    [("size", pa.int64()), ("entries", pa.list_(pa.struct(_ENTRY_SCHEMA)))]
)
_RUN_SLICE_SCHEMA = pa.schema(
    [("range", pa.int64()), ("entries", pa.list_(pa.struct(_ENTRY_SCHEMA)))]
)
_MERGED_SCHEMA = pa.schema(
    [*_ENTRY_SCHEMA, *((name, pa.int64()) for name in ("range", "position", "visit"))]
)


def build_capture_index(
    spark: SparkSession, archive_dir: str, range_entries: int = 250_000
) -> DataFrame:
    """Build an index with one entry per archive record in `archive_dir`, excluding payloads.

    `position` is the zero-based global row number ordered by `url_key` and `captured_at`; `visit`
    is the row number within one key. A revisit takes `payload_bytes` from its response, or null if
    that response is not in the archives. Each task merges at most about `range_entries` entries.
    """
    runs = materialize(
        map_batches(
            read_archive_files(spark, archive_dir), _build_sorted_runs, _RUN_SCHEMA
        )
    )
    boundaries = _choose_range_boundaries(runs, range_entries)

    def partition_runs(batches: Batches) -> Batches:
        for batch in batches:
            for run in batch["entries"]:
                range_ids = [
                    bisect_right(boundaries, key) for key in _get_sort_keys(run.values)
                ]
                unique_range_ids, starts = np.unique(range_ids, return_index=True)
                slices = pa.ListArray.from_arrays([*starts, len(range_ids)], run.values)
                yield pa.record_batch([unique_range_ids, slices], _RUN_SLICE_SCHEMA)

    merged = materialize(
        map_groups(
            map_batches(runs, partition_runs, _RUN_SLICE_SCHEMA),
            ["range"],
            _merge_range,
            _MERGED_SCHEMA,
        )
    )
    return _resolve_revisits(_assign_global_positions(merged), merged).drop("tie")


def merge_runs(runs: Sequence[Iterable]) -> Iterator:
    """K-way merge sorted `runs` with a loser tree, using one comparison per level for each item."""
    iterators = [iter(run) for run in runs]

    def read_next(run_index: int) -> tuple:
        return next(
            ((False, item, run_index) for item in iterators[run_index]),
            (True, run_index, run_index),
        )

    # Each internal node stores the loser of its comparison. Exhausted runs sort last.
    winners = [None] * len(iterators) + [
        read_next(run_index) for run_index in range(len(iterators))
    ]
    losers = [None] * len(iterators)
    for node in range(len(iterators) - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    winner = winners[1] if iterators else (True,)
    while not winner[0]:
        _, item, run_index = winner
        yield item
        winner = read_next(run_index)
        node = (len(iterators) + run_index) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2


def _get_sort_keys(entries: pa.StructArray) -> list[tuple]:
    return list(
        zip(*(entries.field(name).to_numpy(False).tolist() for name in _SORT_COLUMNS))
    )


def _build_sorted_runs(batches: Batches) -> Batches:
    for batch in batches:
        for archive_name, content in zip(
            batch["archive"].to_pylist(), batch["content"]
        ):
            rows = []
            for capture in decode_archive(content.as_buffer()):
                payload_bytes = (
                    None if capture.payload is None else len(capture.payload)
                )
                tiebreaker = -1 if capture.page_id is None else capture.page_id
                rows.append(
                    (
                        *capture[:-1],
                        payload_bytes,
                        url_key(capture.url),
                        tiebreaker,
                        archive_name,
                    )
                )
            if rows:
                run = rows_to_batch(rows, _ENTRY_SCHEMA).sort_by(
                    [(key, "ascending") for key in _SORT_COLUMNS]
                )
                entries = pa.ListArray.from_arrays([0, len(run)], run.to_struct_array())
                yield pa.record_batch([[len(run)], entries], _RUN_SCHEMA)


def _choose_range_boundaries(runs: DataFrame, range_entries: int) -> list[tuple]:
    """Return the lower bound of each range after the first, collecting only these to the driver."""
    n_entries = runs.agg(zero_if_null(F.sum("size"))).first()[0]
    n_ranges = max(
        ceil(n_entries / range_entries), get_shuffle_partitions(runs.sparkSession)
    )
    lower_bounds = (
        runs.select(inline("entries"))
        .filter(
            uniform(xxhash64(*_SORT_COLUMNS), seed=0) * n_entries
            < n_ranges * _SAMPLES_PER_RANGE
        )
        .repartitionByRange(n_ranges, *_SORT_COLUMNS)
        .select(
            spark_partition_id().alias("range"), struct(*_SORT_COLUMNS).alias("key")
        )
        .groupBy("range")
        .agg(F.min("key"))
    )
    return sorted(tuple(key) for _, key in lower_bounds.collect())[1:]


def _merge_range(pieces: pa.Table) -> pa.RecordBatch:
    runs = pieces["entries"].combine_chunks()
    entries = runs.flatten()
    ends = runs.value_lengths().to_numpy().cumsum()
    indexed_keys = [(key, index) for index, key in enumerate(_get_sort_keys(entries))]
    merged = list(
        merge_runs([indexed_keys[start:end] for start, end in zip([0, *ends], ends)])
    )
    url_groups = groupby(key[0] for key, _ in merged)
    visits = [visit for _, group in url_groups for visit, _ in enumerate(group)]
    range_ids = np.full(len(merged), pieces["range"][0].as_py())
    columns = entries.take([index for _, index in merged]).flatten()
    return pa.record_batch(
        [*columns, range_ids, np.arange(len(merged)), visits], _MERGED_SCHEMA
    )


def _assign_global_positions(merged: DataFrame) -> DataFrame:
    """Convert per-range positions to global ones and offset `visit` for URLs that span ranges."""
    preceding_ranges = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    has_new_url = expr("NOT continues OR last_begins > 0")
    range_offsets = (
        merged.groupBy("range")
        .agg(
            count("*").alias("size"),
            F.min("url_key").alias("first_key"),
            F.max("url_key").alias("last_key"),
            F.max(col("position") - col("visit")).alias("last_begins"),
        )
        .withColumn("start", zero_if_null(F.sum("size").over(preceding_ranges)))
        .withColumn(
            "continues",
            last("last_key").over(preceding_ranges).eqNullSafe(col("first_key")),
        )
        .withColumn("begins", when(has_new_url, col("start") + col("last_begins")))
        .withColumn("carried", col("start") - F.max("begins").over(preceding_ranges))
        .selectExpr("range", "start", "if(continues, carried, 0) AS carried")
    )
    return (
        merged.join(broadcast_if_small(checkpointed(range_offsets)), "range")
        .withColumn("visit", expr("visit + if(visit = position, carried, 0)"))
        .withColumn("position", col("start") + col("position"))
        .drop("range", "start", "carried")
    )


def _resolve_revisits(entries: DataFrame, merged: DataFrame) -> DataFrame:
    join_keys = ["refers_to", "payload_digest"]
    referenced_responses = (
        merged.filter("record_type = 'revisit'").select(*join_keys).distinct()
    )
    response_sizes = checkpointed(
        merged.filter("record_type = 'response'")
        .selectExpr("page_id AS refers_to", "payload_digest", "payload_bytes")
        .join(referenced_responses, join_keys, "left_semi")
        .groupBy(*join_keys)
        .agg(F.max("payload_bytes").alias("response_bytes"))
    )
    return (
        lookup_join(entries, response_sizes, join_keys, "left")
        .withColumn("payload_bytes", coalesce("payload_bytes", "response_bytes"))
        .select(*entries.columns)
    )
