"""Exact Jaccard similarity self-join of documents on word shingles, using PartEnum signatures.

1. Compute coarse signatures for every document. A document with more unique signatures than the
   threshold allows cannot have a match. This prunes most of a corpus in one aggregation.
2. Deduplicate the remaining documents by shingle set and compute finer signatures. Prefix
   filtering keeps just enough of each set's rarest signatures to share one with every match,
   which excludes signatures that come from boilerplate.
3. Group likely matches into size-bounded blocks. A *tile* is a pair of blocks, and sets are sent
   to it if they share a signature across those blocks. Each candidate pair is verified exactly in
   one tile. Tiles emit link counts and a spanning forest, so a group of duplicates is never
   expanded into pairs.

Counting the links in a cluster of near-duplicates takes quadratic time in the cluster size. If
only components are needed, large groups are first preclustered (the `knot` column) using
within-block comparisons. Sets in a precluster are then compared only with sets outside it.

Shingles are compared as 64-bit hashes. A null or wordless text has no shingles and no links. Rows
that share an id count as one document, and a row with a null id is never linked. Other columns are
ignored, and empty input produces empty output.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    get,
    least,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from beatledger.functions.numbers import zero_if_null
from beatledger.llm.links import (
    TILE_RESULT_SCHEMA,
    merge_tile_results,
    union_roots,
    build_tile_result,
)
from beatledger.llm.partenum import HASH_BITS, PartEnum
from beatledger.llm.shingles import compute_intersection_sizes, hash_shingles
from beatledger.llm.steps import deduplicate_by_key, materialize
from beatledger.llm.tasks import (
    Batches,
    rows_to_batch,
    split_batches_by_size,
    map_batches,
    map_groups,
)
from beatledger.operators.aggregates import union_all
from beatledger.plans.hints import broadcast_if_small
from beatledger.plans.lineage import checkpointed
from beatledger.plans.skew import lookup_join, salted_join

# Block capacity is measured in slots of this many shingles; a larger set uses several slots.
_SHINGLES_PER_SLOT = 512

_SIGNATURE_SCHEMA = pa.schema(
    [
        ("node", pa.int64()),
        ("n_shingles", pa.int64()),
        ("needed", pa.int64()),
        ("signatures", pa.list_(pa.int64())),
    ]
)
_DIGEST_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary())]
)


def find_jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    block_sets: int = 512,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and, if `count_links`, `n_links` per document.

    Two documents are linked if their shingle sets have a Jaccard similarity of at least
    `threshold`. A component's id is its minimum document id. `block_sets` only affects task size.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    exact_threshold = Fraction(str(threshold))
    coarse_scheme = PartEnum(exact_threshold, parts=1, surplus=1.2)
    texts = deduplicate_by_key(docs.select("doc_id", "text"), "doc_id").select(
        col("doc_id").cast("bigint"), col("text").cast("binary")
    )
    singletons = materialize(
        _find_singletons(
            _compute_signatures(texts, coarse_scheme, shingle_words, keep_empty=False),
            coarse_scheme,
        )
    )
    candidates = materialize(_exclude_singletons(texts, singletons))

    members = _group_equal_sets(candidates, shingle_words)
    distinct_sets = members.filter("doc_id = node").drop("doc_id")
    linked = _link_sets(
        distinct_sets,
        candidates,
        shingle_words,
        exact_threshold,
        count_links,
        block_sets,
    )
    candidate_components = lookup_join(members, linked, ["node"], "left").select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "node", "doc_id").alias("component_id"),
        (zero_if_null("links") + zero_if_null(col("copies") - 1)).alias("n_links"),
    )
    components = candidate_components.union(
        singletons.selectExpr("doc_id", "n_shingles", "doc_id AS own", "0L")
    )
    return components if count_links else components.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the minimum-id document of each component and rows with a null id, with all columns."""
    docs = deduplicate_by_key(docs, "doc_id")
    components = find_jaccard_components(
        docs, shingle_words, threshold, count_links=False
    )
    duplicates = materialize(
        components.filter("doc_id != component_id").select("doc_id")
    )
    return docs.join(
        broadcast_if_small(duplicates), docs.doc_id == duplicates.doc_id, "left_anti"
    )


def _link_sets(
    distinct_sets: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    count_links: bool,
    block_sets: int,
) -> DataFrame:
    """Return `links` and `component_id` for each distinct set that has a match."""
    set_texts = texts.join(
        broadcast_if_small(distinct_sets), col("doc_id") == col("node")
    )

    def compare_tiles(tile_assignments: DataFrame) -> DataFrame:
        tiles = set_texts.select("node", "copies", "text").join(
            broadcast_if_small(materialize(tile_assignments)), "node"
        )
        compare_fn = partial(
            _compare_tile_sets, shingle_words=shingle_words, threshold=threshold
        )
        return materialize(
            map_groups(tiles, ["low", "high"], compare_fn, TILE_RESULT_SCHEMA)
        )

    fine_scheme = PartEnum(threshold, parts=3, surplus=1.6)
    prefixes = _select_prefix_signatures(
        materialize(_compute_signatures(set_texts, fine_scheme, shingle_words))
    )
    prefixes = materialize(prefixes.join(distinct_sets.drop("copies"), "node"))
    preclusters = prefixes.selectExpr("node", "node AS knot").limit(0)
    if (
        not count_links
        and not (skewed_anchors := _find_skewed_anchors(prefixes, block_sets)).isEmpty()
    ):
        preclusters = _precluster_skewed_sets(
            lookup_join(prefixes, skewed_anchors, ["anchor"]), compare_tiles, block_sets
        )
    block_assignments = _assign_blocks(
        prefixes.join(preclusters, "node", "left"), block_sets
    )
    precluster_edges = preclusters.selectExpr("node", "0L AS links", "knot AS reaches")
    return merge_tile_results(
        compare_tiles(_assign_tiles(block_assignments)).union(precluster_edges)
    )


def _compute_signatures(
    texts: DataFrame, scheme: PartEnum, shingle_words: int, keep_empty: bool = True
) -> DataFrame:
    """Return `signatures` per set and band, and how many of them a match must share (`needed`)."""

    def compute_batch_signatures(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "text"):
            rows = []
            for doc_id, text in zip(*batch.to_pydict().values()):
                shingles = hash_shingles(text, shingle_words)
                for band in scheme.bands(len(shingles)):
                    signatures = scheme.signatures(shingles, band, keep_empty)
                    min_overlap = len(signatures) - scheme.unshared(len(shingles), band)
                    rows.append((doc_id, len(shingles), min_overlap, signatures))
            yield rows_to_batch(rows, _SIGNATURE_SCHEMA)

    return map_batches(
        texts.filter("doc_id IS NOT NULL").select("doc_id", "text"),
        compute_batch_signatures,
        _SIGNATURE_SCHEMA,
    )


def _signature_band() -> Column:
    return shiftright("signature", HASH_BITS).cast("int").alias("band")


def _find_singletons(signatures: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return documents with too many unique signatures to have a match in any of their bands."""
    unique_counts = (
        signatures.select(
            "node", "n_shingles", explode("signatures").alias("signature")
        )
        .groupBy("signature")
        .agg(
            F.min("node").alias("doc_id"),
            F.min("n_shingles").alias("n"),
            count("*").alias("k"),
        )
        .filter("k = 1")
        .groupBy("doc_id", "n", _signature_band())
        .count()
    )
    size = col("n")
    upper_bounds = array(*(lit(bound).cast("bigint") for bound in scheme.band_tops))
    max_overlap = least(size, get(upper_bounds, "band"))
    is_isolated = col("count") * scheme.shared > max_overlap * (
        scheme.whole - scheme.shared
    )
    lower_bands = F.filter(
        upper_bounds,
        lambda bound: (bound < size) & (bound * scheme.whole >= size * scheme.shared),
    )
    return (
        unique_counts.filter(is_isolated)
        .groupBy("doc_id", "n")
        .count()
        .filter(col("count") == F.size(lower_bands) + 1)
        .select("doc_id", size.alias("n_shingles"))
    )


def _exclude_singletons(texts: DataFrame, singletons: DataFrame) -> DataFrame:
    """Filter out singletons. The remaining ids are computed first, as they are usually far fewer."""
    candidate_ids = (
        texts.select("doc_id").join(singletons, "doc_id", "left_anti").distinct()
    )
    id_lookup = broadcast_if_small(materialize(candidate_ids.toDF("wanted")))
    return texts.join(id_lookup, col("doc_id").eqNullSafe(col("wanted")), "left_semi")


def _group_equal_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Label each document with the minimum id (`node`) and document count (`copies`) of its set.

    Both are null for a document that cannot be linked.
    """

    def compute_digests(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "text"):
            doc_ids, contents = batch["doc_id"].to_pylist(), batch["text"].to_pylist()
            contents = (hash_shingles(text, shingle_words) for text in contents)
            rows = (
                (doc_id, len(shingles), xxh3_128_digest(shingles))
                for doc_id, shingles in zip(doc_ids, contents)
            )
            yield rows_to_batch(rows, _DIGEST_SCHEMA)

    digests = materialize(map_batches(texts, compute_digests, _DIGEST_SCHEMA))
    can_link = expr("n_shingles > 0 AND doc_id IS NOT NULL")
    groups = digests.filter(can_link).groupBy("digest")
    groups = materialize(
        groups.agg(F.min("doc_id").alias("node"), count("*").alias("copies"))
    )
    members = lookup_join(digests.filter(can_link), groups, ["digest"])
    return materialize(
        members.unionByName(digests.filter(~can_link), allowMissingColumns=True).drop(
            "digest"
        )
    )


def _select_prefix_signatures(signatures: DataFrame) -> DataFrame:
    """Return each set's prefix `signatures` and the minimum node that has any of them (`anchor`).

    All sets use the same signature order, rarest first. Matching sets share at least `needed`
    signatures, so their first common signature is not among the last `needed - 1` of either set.
    """
    postings = signatures.select(
        "node", "needed", explode("signatures").alias("signature")
    )
    shared_signatures = (
        postings.groupBy("signature")
        .agg(count("*").alias("holders"), F.min("node").alias("anchor"))
        .filter("holders > 1")
    )
    sorted_by_frequency = sort_array(
        collect_list(struct("holders", "signature", "anchor"))
    )
    return (
        salted_join(postings, shared_signatures, ["signature"])
        .repartition("node")
        .groupBy("node", _signature_band(), "needed")
        .agg(sorted_by_frequency.alias("shared"))
        .filter("size(shared) >= needed")
        .selectExpr(
            "node", "slice(shared, 1, int(size(shared) - needed + 1)) AS rarest"
        )
        .groupBy("node")
        .agg(
            flatten(collect_list("rarest.signature")).alias("signatures"),
            F.min(array_min("rarest.anchor")).alias("anchor"),
        )
    )


def _total_slots() -> Column:
    return F.sum(ceil(col("n_shingles") / _SHINGLES_PER_SLOT))


def _find_skewed_anchors(prefixes: DataFrame, block_sets: int) -> DataFrame:
    """Return each `anchor` whose sets exceed one block, with the number of `shards` it needs."""
    shard_counts = prefixes.groupBy("anchor").agg(
        ceil(_total_slots() / block_sets).alias("shards")
    )
    return checkpointed(shard_counts.filter("shards > 1"))


def _salted_block_id(seed: int = 0) -> Column:
    return xxhash64("anchor", lit(seed), pmod(xxhash64("node", lit(seed)), "shards"))


def _precluster_skewed_sets(
    skewed_sets: DataFrame,
    compare_tiles: Callable[[DataFrame], DataFrame],
    block_sets: int,
) -> DataFrame:
    """Find large components from within-block links, labelled by their minimum node (`knot`).

    Sets are assigned to blocks twice, with different seeds, so each block overlaps many others.
    """
    salted = union_all(
        skewed_sets.select("node", _salted_block_id(seed).alias("block"))
        for seed in (1, 2)
    )
    linked = merge_tile_results(
        compare_tiles(salted.selectExpr("*", "block AS low", "block AS high"))
    )
    members = linked.join(skewed_sets, "node").selectExpr(
        "node", "n_shingles", "component_id AS knot"
    )
    cluster_sizes = members.groupBy("knot").agg(_total_slots().alias("places"))
    large_clusters = checkpointed(cluster_sizes.filter(2 * col("places") > block_sets))
    return materialize(
        lookup_join(members, large_clusters, ["knot"]).select("node", "knot")
    )


def _assign_blocks(prefixes: DataFrame, block_sets: int) -> DataFrame:
    """Assign each set a `block` based on its precluster, falling back to its anchor.

    `party` identifies the set's precluster if it has one, and its block otherwise.
    """
    is_preclustered = col("knot").isNotNull()
    prefixes = prefixes.withColumn(
        "anchor", xxhash64(is_preclustered, coalesce("knot", "anchor"))
    )
    return materialize(
        lookup_join(
            prefixes, _find_skewed_anchors(prefixes, block_sets), ["anchor"], "left"
        ).select(
            "node",
            "signatures",
            _salted_block_id().alias("block"),
            when(is_preclustered, col("anchor"))
            .otherwise(_salted_block_id())
            .alias("party"),
        )
    )


def _assign_tiles(block_assignments: DataFrame) -> DataFrame:
    """Assign each `node` to its tiles, keyed by the block ids `low` and `high`.

    A node's block is paired with every block of each other group (`party`) that shares one of the
    node's signatures. It is also paired with itself, unless it belongs to a precluster.
    """
    postings = block_assignments.withColumn("signature", explode("signatures")).drop(
        "signatures"
    )
    signature_flags = postings.groupBy("signature").agg(
        (F.min("party") < F.max("party")).alias("crosses")
    )
    cross_group_signatures = materialize(
        signature_flags.filter("crosses").select("signature")
    )
    postings = lookup_join(postings, cross_group_signatures, ["signature"], "left_semi")
    signature_groups = materialize(
        postings.selectExpr("signature", "party AS host").distinct()
    )
    candidates = lookup_join(postings, signature_groups, ["signature"]).filter(
        "party != host"
    )
    group_blocks = checkpointed(
        block_assignments.selectExpr("party AS host", "block AS other").distinct()
    )
    return (
        lookup_join(
            candidates.select("node", "block", "host").distinct(),
            group_blocks,
            ["host"],
        )
        .select("node", "block", "other")
        .union(
            block_assignments.filter("party = block").selectExpr(
                "node", "block", "block AS other"
            )
        )
        .selectExpr(
            "node",
            "block",
            "least(block, other) AS low",
            "greatest(block, other) AS high",
        )
    )


def _compare_tile_sets(
    tile: pa.Table, shingle_words: int, threshold: Fraction
) -> pa.RecordBatch:
    shingle_sets = [
        hash_shingles(text, shingle_words) for text in tile["text"].to_pylist()
    ]
    nodes, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    intersection_sizes = compute_intersection_sizes(shingle_sets)
    union_sizes = sizes[:, None] + sizes - intersection_sizes
    is_similar = (
        intersection_sizes * threshold.denominator >= union_sizes * threshold.numerator
    )
    if tile["low"][0] != tile["high"][0]:
        is_similar &= blocks[:, None] != blocks
    link_counts = (is_similar | is_similar.T) @ copies
    return build_tile_result(
        nodes, link_counts, union_roots(np.arange(len(nodes)), *np.nonzero(is_similar))
    )
