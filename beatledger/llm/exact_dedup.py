"""Exact deduplication, using three-stage aggregation to avoid skew from heavily duplicated texts.

Duplicates are aggregated within each task, then by salted digest, and finally across salts. The
full text is part of the grouping key at every stage. The digest is only used to partition rows and
filter out unique texts, so a hash collision never merges different texts.

Documents are rows with `doc_id` and `text`. Null text is treated as empty, and no other
normalization is applied. Empty input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from beatledger.llm.steps import materialize, text_or_empty
from beatledger.plans.skew import lookup_join

Digest = Callable[[Column], Column]


def find_duplicate_groups(
    docs: DataFrame, salts: int = 64, digest: Digest = xxhash64
) -> DataFrame:
    """Return `digest`, `text`, `keep_id` and `group_size` for each text with a repeated digest."""
    hashed_docs = _hash_documents(docs, digest)
    candidates = lookup_join(
        hashed_docs, _find_repeated_digests(hashed_docs), ["digest"], "left_semi"
    )
    # Salt by partition id so that each task's partial aggregate shuffles a given text only once.
    salted_groups = (
        candidates.withColumn("salt", spark_partition_id() % salts)
        .groupBy("digest", "salt", "text")
        .agg(F.max("doc_id").alias("keep_id"), count("*").alias("group_size"))
    )
    return materialize(
        salted_groups.groupBy("digest", "text").agg(
            F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
        )
    )


def mark_exact_duplicates(
    docs: DataFrame, salts: int = 64, digest: Digest = xxhash64, **extra_cols: Column
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size` and `kept` for every row, followed by `extra_cols`.

    The largest id in each duplicate group is kept; a null id is kept only if the group has no other.
    Identical rows are all counted and get the same result. Other columns of `docs` are ignored.
    """
    joined = _join_duplicate_groups(
        _hash_documents(docs, digest, **extra_cols),
        find_duplicate_groups(docs, salts, digest),
    )
    keep_id = coalesce("keep_id", "doc_id")
    return joined.select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        *extra_cols,
    )


def drop_exact_duplicates(
    docs: DataFrame, salts: int = 64, digest: Digest = xxhash64
) -> DataFrame:
    """Deduplicate by text, keeping exactly one full row with the largest id, even if ids are tied."""
    hashed_docs = _hash_documents(docs, digest, row=struct("*"))
    joined = _join_duplicate_groups(
        hashed_docs, find_duplicate_groups(docs, salts, digest)
    )
    deduplicated = (
        joined.filter("group_size IS NOT NULL AND doc_id <=> keep_id")
        .groupBy("digest", "witness")
        .agg(max_by("row", to_json("row")).alias("row"))
    )
    return (
        joined.filter("group_size IS NULL")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def _hash_documents(docs: DataFrame, digest: Digest, **extra_cols: Column) -> DataFrame:
    return docs.select(
        "doc_id",
        text_or_empty().alias("text"),
        digest(text_or_empty()).alias("digest"),
        *(column.alias(name) for name, column in extra_cols.items()),
    )


def _find_repeated_digests(df: DataFrame) -> DataFrame:
    return materialize(
        df.groupBy("digest").count().filter("count > 1").select("digest")
    )


def _join_duplicate_groups(hashed_docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Add `keep_id` and `group_size`, which are null for documents with a unique digest.

    `groups` shows which digests have hash collisions. Only rows with those digests need their full
    text in the join key, as the `witness` column.
    """
    collisions = _find_repeated_digests(groups).withColumn("collides", lit(True))

    def add_collision_key(df: DataFrame) -> DataFrame:
        flagged = lookup_join(df, collisions, ["digest"], "left")
        collision_key = when(col("collides"), col("text")).otherwise("")
        return flagged.withColumn("witness", collision_key).drop("text", "collides")

    return lookup_join(
        add_collision_key(hashed_docs),
        materialize(add_collision_key(groups)),
        ["digest", "witness"],
        "left",
    )
