"""Deduplicate lines across micro-batches by tracking the keys a stream has already stored.

The deduplication key is (`incident_id`, `digest`). Keys are append-only, so they are stored as
plain Parquet and need no merge on read.
"""

import math
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    count,
    shiftright,
    xxhash64,
)

from beatledger.operators.aggregates import count_by
from beatledger.plans.hints import (
    get_broadcast_threshold,
    fits_broadcast,
    estimate_row_bytes,
)
from beatledger.plans.lineage import cached
from beatledger.sources.commits import Snapshot
from beatledger.sources.files import folder_bytes
from beatledger.sources.layers import get_range_bytes

_SEEN = "seen"
_SCHEMA = "incident_id bigint, digest binary"
_KEYS = ["incident_id", "digest"]
_MAX_SMALL_FOLDERS = 16
_MAX_BLOCK_BITS = 16


@contextmanager
def unseen_lines(snapshot: Snapshot, lines: DataFrame) -> Iterator[DataFrame]:
    """Yield the deduplicated `lines` not seen before, for use inside the `with` block.

    `lines` should already be cached. Only an 8-byte hash per line is shuffled to find candidate
    duplicates. Lines with a unique hash are new and skip the shuffle; the rest are compared by
    digest. If the duplicate hashes are too many to broadcast, all lines are compared by digest.
    """
    with _load_candidate_keys(snapshot, lines.select("incident_id")) as seen_keys:
        lines, seen_keys = (
            df.withColumn("hash", xxhash64("digest")) for df in (lines, seen_keys)
        )
        hash_counts = count_by(
            lines.select("hash").union(seen_keys.select("hash")), "hash"
        )
        with cached(hash_counts.filter("n > 1").select("hash")) as duplicate_hashes:
            if fits_broadcast(duplicate_hashes):
                broadcast_hashes = broadcast(duplicate_hashes)
                unique_lines = lines.join(broadcast_hashes, "hash", "left_anti")
                candidates = (
                    df.join(broadcast_hashes, "hash", "left_semi")
                    for df in (lines, seen_keys)
                )
                parallelism = snapshot.spark.sparkContext.defaultParallelism
                deduplicated = _deduplicate_against_seen(*candidates).coalesce(
                    parallelism
                )
            else:
                unique_lines, deduplicated = lines.limit(0), _deduplicate_against_seen(
                    lines, seen_keys
                )
            with cached(deduplicated.drop("hash")) as deduplicated_lines:
                yield unique_lines.drop("hash").unionByName(deduplicated_lines)


def record_seen_keys(snapshot: Snapshot, lines: DataFrame) -> None:
    """Stage the keys of new `lines`, compacting small batch directories once enough accumulate."""
    spark = snapshot.spark
    keys = lines.select(_KEYS)
    paths = snapshot.paths(_SEEN)
    small_paths = [
        path for path in paths if folder_bytes(spark, path) < get_range_bytes(spark)
    ]
    if len(small_paths) >= _MAX_SMALL_FOLDERS:
        existing_keys = spark.read.schema(_SCHEMA).parquet(*small_paths)
        keys = existing_keys.union(keys).repartitionByRange("incident_id")
        snapshot.assign(_SEEN, [path for path in paths if path not in small_paths])
    keys.write.parquet(snapshot.extend(_SEEN))


def _load_candidate_keys(
    snapshot: Snapshot, ids: DataFrame
) -> AbstractContextManager[DataFrame]:
    """Load the stored keys that may match `ids`. Duplicate lines always share an incident id.

    Keys pruned by `ids` are cached so their files are scanned once. If the ids are too sparse for
    pruning, caching is skipped because it would cover the stream's entire history.
    """
    # The legacy layout stores keys in several datasets, one per id range.
    datasets = [name for name in snapshot.datasets if name.partition(".")[0] == _SEEN]
    seen_keys = snapshot.read(_SCHEMA, *datasets)
    if not datasets:
        return nullcontext(seen_keys)
    incident_id = col("incident_id")
    min_id, max_id, n_ids = ids.agg(
        F.min(incident_id), F.max(incident_id), count("*")
    ).first()
    seen_keys = seen_keys.filter(incident_id.between(min_id, max_id))
    max_broadcast_rows = get_broadcast_threshold(snapshot.spark) // estimate_row_bytes(
        ids
    )
    if n_ids <= max_broadcast_rows:
        return cached(seen_keys.join(broadcast(ids), "incident_id", "left_semi"))

    # Too many ids to broadcast: use range buckets, halving their width while the broadcast fits.
    (n_buckets,) = ids.agg(
        approx_count_distinct(shiftright(incident_id, _MAX_BLOCK_BITS))
    ).first()
    if not 0 < n_buckets <= max_broadcast_rows:
        return nullcontext(seen_keys)
    extra_bits = int(math.log2(max_broadcast_rows / n_buckets))
    bucket = shiftright(incident_id, max(_MAX_BLOCK_BITS - extra_bits, 0))
    buckets = ids.select(bucket.alias("block")).distinct()
    return cached(
        seen_keys.join(broadcast(buckets), bucket == col("block"), "left_semi")
    )


def _deduplicate_against_seen(lines: DataFrame, seen_keys: DataFrame) -> DataFrame:
    """Deduplicate `lines` and drop those already in `seen_keys`.

    Both steps use the same keys, so line text is shuffled once, after map-side deduplication.
    """
    return lines.dropDuplicates(_KEYS).join(seen_keys.select(_KEYS), _KEYS, "left_anti")
