"""Hot key detection and salted joins for skewed data."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from beatledger.plans.hints import fits_broadcast, get_shuffle_partitions

HOT_KEY_ROWS_SETTING = "spark.beatledger.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# Any key outside the top 1,000 accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1_000
_SAMPLES_PER_HOT_KEY = 50


@dataclass(frozen=True)
class HotKeys:
    """The hashes of a table's hot keys and the number of salt buckets (`pieces`) to use."""

    hashes: tuple[int, ...] = ()
    pieces: int = 1

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def holds(self, keys: Sequence[str]) -> Column:
        """Return a non-null boolean column that is true where `keys` match a hot key."""
        columns = "`, `".join(keys)
        hashes = ", ".join(map(str, self.hashes))
        return expr(f"xxhash64(`{columns}`) IN ({hashes})")


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Estimate the hot keys from a small sample of the `keys` columns.

    The estimate only controls partitioning, so a missed key affects performance, not correctness.
    """
    spark = rows.sparkSession
    threshold = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    min_samples = min(threshold, _SAMPLES_PER_HOT_KEY)
    top_keys = (
        rows.select(xxhash64(*keys).alias("hash"))
        .sample(min_samples / threshold, seed=0)
        .groupBy("hash")
        .count()
        .filter(col("count") >= min_samples)
        .orderBy(desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    num_buckets = 2 * sum(row["count"] for row in top_keys) // min_samples
    return HotKeys(
        tuple(row["hash"] for row in top_keys),
        min(num_buckets, 4 * get_shuffle_partitions(spark)),
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join distinct `rows` to a `lookup` with one row per key, salting hot keys to reduce skew.

    The salt is a hash of the row's contents, so it is deterministic across task retries. Only
    lookup rows with hot keys are replicated. `how` must be an inner join or any left join type.
    Pass `hot` if it is already known; otherwise detecting it takes an extra scan of `rows`.
    """
    if hot is None:
        hot = find_hot_keys(rows, keys)
    if not hot:
        return rows.join(lookup, list(keys), how)
    # Align the join key types, since equal values of different types can hash differently.
    lookup = lookup.withColumns(
        {key: col(key).cast(rows.schema[key].dataType) for key in keys}
    )
    num_buckets = when(hot.holds(keys), hot.pieces).otherwise(1)
    hashable_cols = (name for name, dtype in rows.dtypes if "map<" not in dtype)
    salted_rows = rows.withColumn("_salt", pmod(F.hash(*hashable_cols), num_buckets))
    salted_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_rows.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a checkpointed `lookup` table.

    Broadcasts `lookup` if it fits, to avoid shuffling `rows`. Otherwise uses `salted_join`.
    """
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how)
