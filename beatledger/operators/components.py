"""Connected components by randomised contraction.

Nodes are ranked randomly, and each merges into the lowest-ranked of itself and its neighbours.
This shrinks the graph by a constant factor per iteration regardless of topology, so a chain of a
million nodes takes about twenty iterations, each on a smaller graph. See Boegeholz, Brand and
Todor, "In-database connected component analysis", ICDE 2020.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, expr, least

from beatledger.plans.hints import get_broadcast_threshold, estimate_row_bytes
from beatledger.plans.lineage import checkpointed, written
from beatledger.plans.skew import find_hot_keys, salted_join

Join = Callable[[DataFrame, DataFrame, list[str], str], DataFrame]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for every node with an edge (`a`, `b`) to another node.

    Node IDs are integers. Each component is labelled with an arbitrary one of its nodes.
    """
    edges = checkpointed(edges.select("a", "b").filter("a != b"))
    contractions: list[tuple[DataFrame, Join]] = []
    while num_edges := edges.count():
        adjacency = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
        parents = _assign_parents(adjacency, len(contractions))
        # There are at most two nodes per edge.
        if 2 * num_edges * estimate_row_bytes(parents) <= get_broadcast_threshold(
            edges.sparkSession
        ):
            join, materialize = _broadcast_join, checkpointed
        else:
            join = partial(salted_join, hot=find_hot_keys(adjacency, ["node"]))
            materialize = written
        contractions.append((parents, join))
        edges = materialize(_contract_edges(edges, parents, join))

    # Propagate labels in reverse: each node inherits its parent's label, or else the parent's ID.
    labels = edges.toDF("node", "component").limit(0)
    for parents, join in reversed(contractions):
        inherited = join(
            parents, labels.toDF("parent", "component"), ["parent"], "left"
        )
        labels = inherited.select(
            "node", coalesce("component", "parent").alias("component")
        )
    return checkpointed(labels)


def _assign_parents(adjacency: DataFrame, iteration: int) -> DataFrame:
    """Assign each `node` the `parent` that it merges into.

    The first iteration ranks by node ID, which immediately collapses a star centred on its smallest
    node. Each random ranking is then used for two iterations; the second collapses any other star.
    """

    def build_sort_key(column: str) -> Column:
        rank = f"xxhash64({(iteration + 1) // 2}, {column})" if iteration else column
        return expr(f"struct({rank} AS rank, {column} AS id)")

    lowest_ranked = least(build_sort_key("node"), F.min(build_sort_key("neighbour")))
    return adjacency.groupBy("node").agg(lowest_ranked["id"].alias("parent"))


def _broadcast_join(
    rows: DataFrame, nodes: DataFrame, keys: list[str], how: str
) -> DataFrame:
    return rows.join(broadcast(nodes), keys, how)


def _contract_edges(edges: DataFrame, parents: DataFrame, join: Join) -> DataFrame:
    """Replace each endpoint with its parent, dropping self-loops and duplicate edges."""
    for endpoint in ("a", "b"):
        edges = join(
            edges, parents.toDF(endpoint, f"parent_{endpoint}"), [endpoint], "left"
        )
    return (
        edges.filter("parent_a != parent_b")
        .selectExpr(
            "least(parent_a, parent_b) AS a", "greatest(parent_a, parent_b) AS b"
        )
        .distinct()
    )
