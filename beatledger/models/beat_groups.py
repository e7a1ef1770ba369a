"""Cluster patrol beats into peer groups with k-means on their crime type distributions (mixes)."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    from_json,
    lit,
    min_by,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from beatledger.operators.aggregates import count_by, global_aggregate
from beatledger.operators.incidents import filter_not_null
from beatledger.operators.ordered import running_totals, slice_table
from beatledger.plans.concurrency import run_concurrently
from beatledger.plans.lineage import checkpointed
from beatledger.sources.tables import write_table

_KMEANS_RUNS = 3


def group_beats(
    incidents: DataFrame, mixes_output: str, groups: int = 5, min_incidents: int = 10
) -> DataFrame:
    """Cluster beats by mix into `groups` clusters, capped at the number of distinct mixes.

    Returns each `beat_id` with `n`, `top_type` and `group_id` (the lowest beat ID in its cluster).
    Beats below `min_incidents` are too noisy to cluster and get a null `group_id`. Centroids are
    written to a new table at `mixes_output` as `group_id`, `type_key` and `share`.
    """
    keys = ["beat_id", "type_key"]
    counts = checkpointed(
        count_by(filter_not_null(incidents, *keys), keys).withColumnRenamed(
            "n", "type_n"
        )
    )
    beats = counts.groupBy("beat_id").agg(
        F.sum("type_n").alias("n"),
        min_by("type_key", struct(-col("type_n"), "type_key")).alias("top_type"),
    )
    shares = checkpointed(
        counts.join(beats.filter(col("n") >= min_incidents), "beat_id").select(
            "beat_id", "type_key", (col("type_n") / col("n")).alias("share")
        )
    )

    clustered = _assign_clusters(checkpointed(_build_mix_vectors(shares)), groups)
    clusters = clustered.groupBy("cluster").agg(
        F.min("beat_id").alias("group_id"), count("*").alias("beats")
    )
    members = clustered.join(clusters, "cluster")
    centroids = (
        shares.join(members, "beat_id")
        .groupBy("group_id", "type_key")
        .agg(F.sum(col("share") / col("beats")).alias("share"))
    )
    write_table(centroids, mixes_output)
    return beats.join(members.select("beat_id", "group_id"), "beat_id", "left")


def _build_mix_vectors(shares: DataFrame) -> DataFrame:
    """Return each `beat_id` with its `mix` as a sorted array and as a sparse `features` vector.

    Each crime type maps to its own feature index.
    """
    types = slice_table(shares.select("type_key").distinct(), ["type_key"])
    type_indices = running_totals(types, ["type_key"], axis=lit(1))
    # Spark has no built-in function to construct a sparse vector, but it can parse one from JSON.
    vector = struct(
        lit(0).alias("type"),
        lit(types.count() + 1).alias("size"),
        col("mix.axis").alias("indices"),
        col("mix.share").alias("values"),
    )
    return (
        shares.join(type_indices, "type_key")
        .groupBy("beat_id")
        .agg(sort_array(collect_list(struct("axis", "share"))).alias("mix"))
        .withColumn(
            "features", from_json(to_json(array(vector)), ArrayType(VectorUDT()))[0]
        )
    )


def _assign_clusters(mixes: DataFrame, max_clusters: int) -> DataFrame:
    """Add `cluster` from the lowest-cost k-means run, then fill any empty clusters."""
    num_clusters = min(max_clusters, mixes.select("mix").distinct().count())
    if num_clusters < 2:
        return mixes.withColumn("cluster", lit(0))
    kmeans = partial(KMeans, k=num_clusters, predictionCol="cluster")
    fit_jobs = (partial(kmeans(seed=seed).fit, mixes) for seed in range(_KMEANS_RUNS))
    best_model = min(
        run_concurrently(mixes.sparkSession, *fit_jobs),
        key=lambda model: model.summary.trainingCost,
    )
    clustered = checkpointed(best_model.transform(mixes))
    num_empty = num_clusters - sum(size > 0 for size in best_model.summary.clusterSizes)
    for i in range(num_empty):
        clustered = fill_empty_cluster(clustered, num_clusters + i)
    return clustered


def fill_empty_cluster(clustered: DataFrame, new_cluster: int) -> DataFrame:
    """Replace an empty k-means cluster by moving one mix from a multi-mix cluster to `new_cluster`."""
    mix_bounds = clustered.groupBy("cluster").agg(
        F.min("mix").alias("low"), F.max("mix").alias("high")
    )
    mix_to_move = global_aggregate(
        mix_bounds.filter(col("low") != col("high")), F.max("high")
    )
    cluster = when(col("mix") == mix_to_move, new_cluster).otherwise(col("cluster"))
    return checkpointed(clustered.withColumn("cluster", cluster))
