"""Aggregate the per-tile results of a similarity join into link counts and connected components.

A *tile* compares two size-bounded blocks of nodes. However many links it finds, it emits one row
per linked node, with the node's link count and the minimum node reachable within the tile.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatledger.operators.components import connected_components
from beatledger.plans.lineage import checkpointed
from beatledger.plans.skew import lookup_join

TILE_RESULT_SCHEMA = pa.schema(
    [("node", pa.int64()), ("links", pa.int64()), ("reaches", pa.int64())]
)


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add `left`-`right` edges to a depth-one union-find forest and return each index's root."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def build_tile_result(
    nodes: np.ndarray, link_counts: np.ndarray, roots: np.ndarray
) -> pa.RecordBatch:
    """Build a batch with each linked node, its link count and the minimum node sharing its root."""
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, roots, nodes)
    is_linked = link_counts > 0
    return pa.record_batch(
        [nodes[is_linked], link_counts[is_linked], min_nodes[roots][is_linked]],
        TILE_RESULT_SCHEMA,
    )


def merge_tile_results(tile_results: DataFrame) -> DataFrame:
    """Return each `node` with its total `links` and minimum reachable node (`component_id`).

    `tile_results` is read more than once, so it should be materialized.
    """
    labels = connected_components(tile_results.selectExpr("node AS a", "reaches AS b"))
    component_ids = checkpointed(
        labels.groupBy("component").agg(F.min("node").alias("component_id"))
    )
    return checkpointed(
        lookup_join(labels, component_ids, ["component"])
        .unionByName(tile_results, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.sum("links").alias("links"), F.min("component_id").alias("component_id"))
    )
