"""Find near-duplicate embeddings exactly, using dual-tree traversal of cover trees.

The top levels of the tree are stored as a table. At each level, Spark partitions the vectors into
cells around sampled centres and uses each cell's covering radius to prune cell pairs. Leaf cells
are bounded in size and indexed with cover trees, and tasks traverse the remaining pairs of trees.
Identical vectors are deduplicated first, and links within tight clusters are counted in bulk.

Pruning depends on the data. As with any exact method, vectors with no cluster structure leave
every cell pair as a candidate, which makes the cost quadratic.

Vectors that are null, empty or zero, have a null or non-finite component, or have a null id are
never linked. Vectors of different dimensions are not linked to each other. Rows are deduplicated
by id. Other columns are ignored, and empty input produces empty output.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil, isqrt, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    min_by,
    pmod,
    sqrt,
    struct,
    when,
    xxhash64,
)

from beatledger.functions.numbers import zero_if_null
from beatledger.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    build_tree,
    chord_distance,
    normalize_vectors,
    find_linked_ranges,
)
from beatledger.llm.links import (
    TILE_RESULT_SCHEMA,
    merge_tile_results,
    union_roots,
    build_tile_result,
)
from beatledger.llm.steps import deduplicate_by_key, materialize
from beatledger.llm.tasks import rows_to_batch, map_groups
from beatledger.plans.hints import get_shuffle_partitions
from beatledger.plans.lineage import checkpointed
from beatledger.plans.skew import lookup_join

_BUNDLE_BYTES = 24 << 20
_RANGES_PER_BATCH = 100_000
_VECTOR_TYPE = pa.list_(pa.float64())
_ASSIGNMENT_SCHEMA = pa.schema(
    [
        ("node", pa.int64()),
        ("copies", pa.int64()),
        ("vector", _VECTOR_TYPE),
        ("parent", pa.int64()),
        ("branch", pa.int64()),
        ("distance", pa.float64()),
    ]
)
_TREE_SCHEMA = pa.schema(
    [
        ("cell", pa.int64()),
        ("tree", pa.int64()),
        ("nodes", pa.list_(pa.int64())),
        ("copies", pa.list_(pa.int64())),
        ("vectors", pa.binary()),
        ("starts", pa.list_(pa.int64())),
        ("ends", pa.list_(pa.int64())),
        ("children", pa.list_(pa.int64())),
        ("radii", pa.list_(pa.float64())),
    ]
)


def find_embedding_components(
    embeddings: DataFrame,
    threshold: float = 0.9,
    cell_vectors: int = 2048,
    branches: int = 64,
) -> DataFrame:
    """Find connected components of similar vectors in rows of `vec_id` and `embedding`.

    Return `vec_id`, `n_links`, `component_id` and `kept`. Two vectors are linked if their cosine
    similarity, in double precision, is at least `threshold`. The smallest id in each component is
    its `component_id` and is kept. `cell_vectors` is the target cell size and `branches` is the
    maximum branching factor; neither affects the result.
    """
    rows = deduplicate_by_key(
        embeddings.select("vec_id", "embedding"), "vec_id"
    ).select(
        col("vec_id").cast("bigint"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_valid = expr(
        "vec_id IS NOT NULL AND exists(vector, x -> x != 0)"
        " AND forall(vector, x -> abs(x) < double('inf'))"
    )
    digest = concat_ws(
        " ", *(F.hex(xxhash64(lit(seed), "vector")) for seed in range(2))
    )
    rows = materialize(rows.withColumn("digest", when(is_valid, digest)))
    points = materialize(
        rows.filter("digest IS NOT NULL")
        .groupBy("digest", "vector")
        .agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
    )

    assignments, cell_pairs = _partition_into_cells(
        points, threshold, cell_vectors, branches
    )
    shards = _assign_shards(assignments, 1.5 * cell_vectors)
    trees = materialize(
        map_groups(shards, ["cell", "shard"], _build_cover_tree, _TREE_SCHEMA)
    )
    traverse = partial(_traverse_tile, threshold=threshold)
    tile_results = map_groups(
        _build_tiles(trees, cell_pairs), ["low", "high"], traverse, TILE_RESULT_SCHEMA
    )
    components = merge_tile_results(materialize(tile_results))

    members = lookup_join(
        rows.drop("vector"), points.drop("vector"), ["digest"], "left"
    )
    component_id = coalesce("component_id", "node", "vec_id")
    return lookup_join(members, components, ["node"], "left").select(
        "vec_id",
        (zero_if_null("links") + zero_if_null(col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _partition_into_cells(
    points: DataFrame, threshold: float, cell_vectors: int, branches: int
) -> tuple[DataFrame, DataFrame]:
    """Return the points with their leaf `cell`, and the cell pairs (`a`, `b`) that may be linked."""
    target_cells = max(points.count() / cell_vectors, 2)
    levels = ceil(log(target_cells, branches))
    branches = ceil(target_cells ** (1 / levels))
    assignments = points.selectExpr(
        "node", "copies", "vector", "bigint(size(vector)) AS cell"
    )
    cell_pairs = assignments.selectExpr("cell AS a", "cell AS b").distinct()
    for _ in range(levels):
        assignments, cells = _split_cells(assignments, branches, cell_vectors)
        cell_pairs = checkpointed(
            _find_candidate_cell_pairs(
                cell_pairs, cells, float(chord_distance(threshold)) + DISTANCE_TOLERANCE
            )
        )
    return assignments, cell_pairs


def _assign_shards(assignments: DataFrame, vectors_per_shard: float) -> DataFrame:
    """Hash-partition each cell evenly, regardless of geometry, adding `shard` and the `shards` count."""
    shard_counts = assignments.groupBy("cell").agg(
        F.ceil(count("*") / vectors_per_shard).alias("shards")
    )
    sharded = lookup_join(assignments, checkpointed(shard_counts), ["cell"])
    return sharded.withColumn("shard", pmod(xxhash64("node"), "shards"))


def _split_cells(
    assignments: DataFrame, branches: int, vectors_per_shard: int
) -> tuple[DataFrame, DataFrame]:
    """Assign each point to its cell's nearest sampled centre; return the assignments and new cells."""
    sharded = _assign_shards(assignments, vectors_per_shard)
    sample_hash = xxhash64("cell", "node")
    centres = checkpointed(
        sharded.groupBy(
            "cell", "shards", pmod(sample_hash, branches).alias("branch")
        ).agg(min_by("vector", sample_hash).alias("vector"))
    )
    replicated_centres = centres.withColumn(
        "shard", explode(expr("sequence(0, shards - 1)"))
    )
    groups = sharded.unionByName(replicated_centres, allowMissingColumns=True)
    reassigned = materialize(
        map_groups(groups, ["cell", "shard"], _choose_centres, _ASSIGNMENT_SCHEMA)
    )
    cells = (
        reassigned.groupBy("parent", "branch")
        .agg(F.max("distance").alias("radius"))
        .join(
            centres.selectExpr("cell AS parent", "branch", "vector"),
            ["parent", "branch"],
        )
        .withColumn("peak", expr("array_max(transform(vector, x -> abs(x)))"))
        .withColumn("vector", expr("transform(vector, x -> x / peak)"))
        .withColumn(
            "norm", expr("sqrt(aggregate(vector, 0D, (sum, x) -> sum + x * x))")
        )
        .withColumn("centre", expr("transform(vector, x -> x / norm)"))
    )
    cell_id = xxhash64("parent", "branch").alias("cell")
    return (
        reassigned.select("node", "copies", "vector", cell_id),
        checkpointed(cells.select("parent", cell_id, "centre", "radius")),
    )


def _find_candidate_cell_pairs(
    parent_pairs: DataFrame, cells: DataFrame, max_distance: float
) -> DataFrame:
    """Expand `parent_pairs` into child pairs whose covering balls are at most `max_distance` apart."""
    squared_diffs = "zip_with(first.centre, second.centre, (x, y) -> (x - y) * (x - y))"
    centre_distance = sqrt(expr(f"aggregate({squared_diffs}, 0D, (sum, x) -> sum + x)"))
    child = struct("cell", "centre", "radius")
    return (
        parent_pairs.join(
            cells.select(col("parent").alias("a"), child.alias("first")), "a"
        )
        .join(cells.select(col("parent").alias("b"), child.alias("second")), "b")
        .filter("a != b OR first.cell <= second.cell")
        .filter(
            centre_distance <= col("first.radius") + col("second.radius") + max_distance
        )
        .selectExpr("first.cell AS a", "second.cell AS b")
    )


def _build_tiles(trees: DataFrame, cell_pairs: DataFrame) -> DataFrame:
    """Return the trees needed by each tile (`low`, `high`), with the `partners` to compare them to.

    Trees are hashed into bundles, and a tile holds all candidate pairs between two bundles. Each
    tree is therefore shuffled once per bundle instead of once per partner.
    """
    total_bytes = trees.agg(zero_if_null(F.sum(length("vectors")))).first()[0]
    n_bundles = max(
        ceil(total_bytes / _BUNDLE_BYTES),
        isqrt(4 * get_shuffle_partitions(trees.sparkSession)),
    )
    bundle_ids = [
        pmod(xxhash64(tree_col), n_bundles) for tree_col in ("first", "second")
    ]
    return (
        cell_pairs.join(trees.selectExpr("cell AS a", "tree AS first"), "a")
        .join(trees.selectExpr("cell AS b", "tree AS second"), "b")
        .filter("a != b OR first <= second")
        .withColumns({"low": least(*bundle_ids), "high": greatest(*bundle_ids)})
        .selectExpr(
            "low", "high", "stack(2, first, second, second, NULL) AS (tree, partner)"
        )
        .groupBy("low", "high", "tree")
        .agg(collect_list("partner").alias("partners"))
        .join(trees.hint("shuffle_merge"), "tree")
    )


def _to_scaled_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to matrix rows, scaling each by a power of two so squaring cannot overflow."""
    matrix = vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _choose_centres(group: pa.Table) -> pa.RecordBatch:
    points = group.filter(group["branch"].is_null())
    centres = group.filter(group["branch"].is_valid()).sort_by("branch")
    if not len(points):
        return rows_to_batch([], _ASSIGNMENT_SCHEMA)
    cosines = (
        normalize_vectors(_to_scaled_matrix(points["vector"]))
        @ normalize_vectors(_to_scaled_matrix(centres["vector"])).T
    )
    passthrough_cols = (
        points[name].combine_chunks() for name in ("node", "copies", "vector", "cell")
    )
    nearest = centres["branch"].to_numpy()[cosines.argmax(axis=1)]
    return pa.record_batch(
        [*passthrough_cols, nearest, chord_distance(cosines.max(axis=1))],
        _ASSIGNMENT_SCHEMA,
    )


def _build_cover_tree(shard: pa.Table) -> pa.RecordBatch:
    vectors = _to_scaled_matrix(shard["vector"])
    order, tree = build_tree(vectors)
    nodes, copies = (shard[name].to_numpy()[order] for name in ("node", "copies"))
    key = shard["cell"][0].as_py(), nodes.min()
    return rows_to_batch(
        [(*key, nodes, copies, vectors[order].tobytes(), *tree)], _TREE_SCHEMA
    )


def _traverse_tile(tile: pa.Table, threshold: float) -> pa.RecordBatch:
    trees = {row["tree"].as_py(): row for row in tile.to_struct_array()}
    results = [
        _traverse_pair((tree, trees[partner_id]), partner_id == tree_id, threshold)
        for tree_id, tree in trees.items()
        for partner_id in tree["partners"].as_py()
    ]
    return pa.concat_batches(results)


def _traverse_pair(
    tree_rows: tuple[pa.StructScalar, pa.StructScalar],
    is_self_join: bool,
    threshold: float,
) -> pa.RecordBatch:
    def get_field_arrays(field: str) -> list[np.ndarray]:
        return [row[field].values.to_numpy() for row in tree_rows]

    trees = tuple(map(CoverTree, *map(get_field_arrays, CoverTree._fields)))
    vectors = tuple(
        np.frombuffer(row["vectors"].as_py()).reshape(len(row["nodes"]), -1)
        for row in tree_rows
    )
    nodes, copies = (
        np.concatenate(get_field_arrays(field)[is_self_join:])
        for field in ("nodes", "copies")
    )
    right_offset = 0 if is_self_join else len(vectors[0])

    def sum_range_updates(
        starts: np.ndarray, ends: np.ndarray, increments: np.ndarray | int
    ) -> np.ndarray:
        deltas = np.zeros(len(nodes) + 1, np.int64)
        np.add.at(deltas, starts, increments)
        np.subtract.at(deltas, ends, increments)
        return deltas.cumsum()[:-1]

    prefix_sums = np.concatenate(([0], copies.cumsum()))
    # A self-join finds each pair in both directions and also matches each vector with itself.
    link_counts = -copies * is_self_join
    roots = np.arange(len(nodes))
    for ranges in _batch_ranges(find_linked_ranges(trees, vectors, threshold)):
        left, right = ranges[:2], ranges[2:] + right_offset
        link_counts += sum_range_updates(
            *left, prefix_sums[right[1]] - prefix_sums[right[0]]
        )
        if not is_self_join:
            link_counts += sum_range_updates(
                *right, prefix_sums[left[1]] - prefix_sums[left[0]]
            )
        # Vectors in a linked range are transitively connected through the opposite range.
        successors = np.flatnonzero(
            sum(sum_range_updates(start + 1, end, 1) for start, end in (left, right))
        )
        roots = union_roots(
            union_roots(roots, left[0], right[0]), successors, successors - 1
        )
    return build_tile_result(nodes, link_counts, roots)


def _batch_ranges(
    linked_ranges: Iterator[tuple[np.ndarray, ...]],
) -> Iterator[np.ndarray]:
    buffer, size = [], 0
    for ranges in linked_ranges:
        buffer.append(ranges)
        if (size := size + len(ranges[0])) > _RANGES_PER_BATCH:
            yield np.hstack(buffer)
            buffer, size = [], 0
    if size:
        yield np.hstack(buffer)
