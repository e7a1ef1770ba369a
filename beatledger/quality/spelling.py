"""Fuzzy matching of rare report keys that are likely misspellings of common ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    levenshtein,
    min_by,
    sequence,
    struct,
)

from beatledger.operators.aggregates import global_aggregate
from beatledger.plans.lineage import checkpointed


def suggest_merges(
    counts: DataFrame,
    max_common_keys: int = 200,
    max_distance: int = 2,
    min_length: int = 4,
) -> DataFrame:
    """Match each rare report key to the closest common key within `max_distance` edits, if any.

    A key is common if it accounts for at least `1 / max_common_keys` of the lines, which bounds
    the number of common keys so they can be broadcast. Ties in edit distance are broken by highest
    count, then smallest key. Keys shorter than `min_length` are too ambiguous to get a suggestion.
    """
    counts = checkpointed(counts)
    is_common = col("n") * max_common_keys >= global_aggregate(counts, F.sum("n"))
    length = F.length("key")
    common_keys = counts.filter(is_common).select(
        col("key").alias("suggested_key"),
        col("n").alias("suggested_n"),
        explode(sequence(length - max_distance, length + max_distance)).alias("length"),
    )
    rare_keys = counts.filter(~is_common & (length >= min_length)).withColumn(
        "length", length
    )
    best_match = min_by(
        struct("suggested_key", "suggested_n", "distance"),
        struct("distance", -col("suggested_n"), "suggested_key"),
    )
    return (
        rare_keys.join(broadcast(common_keys), "length")
        .withColumn("distance", levenshtein("key", "suggested_key", max_distance))
        .filter(col("distance") > 0)
        .groupBy("key", "n")
        .agg(best_match.alias("best"))
        .select("key", "n", "best.*")
    )
