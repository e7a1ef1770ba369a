"""Cover tree construction for a bounded-size cell of vectors, and dual-tree traversal.

See Beygelzimer, Kakade and Langford, "Cover trees for nearest neighbor", ICML 2006. The metric is
chord distance on the unit sphere: cosine similarity c corresponds to distance sqrt(2 - 2c).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Exceeds the rounding error of a distance. Bounds must clear the threshold by this margin, so that
# borderline cases are always decided by the cosine similarity of two individual vectors.
DISTANCE_TOLERANCE = 1e-6

# A dense matrix product is worthwhile if at least one in this many of its pairs is a candidate.
_MAX_SPARSITY = 64

# Larger blocks of nodes are compared in several steps to bound the memory used per step.
_NODES_PER_STEP = 256


class CoverTree(NamedTuple):
    """A cover tree stored in breadth-first order, with a contiguous range of vectors per node.

    Node n covers the vectors in [`starts[n]`, `ends[n]`). The first is its centre, and all are
    within `radii[n]` of it. Its children are the nodes in [`children[n]`, `children[n + 1]`), and
    the first child shares its centre.
    """

    starts: np.ndarray
    ends: np.ndarray
    children: np.ndarray
    radii: np.ndarray


def chord_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def build_tree(vectors: np.ndarray) -> tuple[np.ndarray, CoverTree]:
    """Return a permutation of the `vectors` indices and a cover tree over the reordered vectors.

    A node's children cover it using the next lower power of two as their radius, and their centres
    are separated by more than that radius.
    """
    unit_vectors = normalize_vectors(vectors)
    order = np.arange(len(vectors))
    ranges = [(0, len(vectors))]
    children = []
    radii = []
    for start, end in ranges:
        children.append(len(ranges))
        if end - start == 1:
            radii.append(0.0)
            continue
        members = order[start:end].copy()
        radii.append(
            float(
                chord_distance((unit_vectors[members] @ unit_vectors[members[0]]).min())
            )
        )
        for covered in _build_greedy_net(unit_vectors[members], radii[-1]):
            order[start : start + len(covered)] = members[covered]
            ranges.append((start, start + len(covered)))
            start += len(covered)
    return order, CoverTree(
        *np.array(ranges).T, np.array([*children, len(ranges)]), np.array(radii)
    )


def find_linked_ranges(
    trees: tuple[CoverTree, CoverTree],
    vectors: tuple[np.ndarray, np.ndarray],
    threshold: float,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (left starts, left ends, right starts, right ends) for fully linked pairs of ranges.

    Each vector pair with cosine similarity of at least `threshold` falls in exactly one range pair.
    A node pair is pruned if its radii rule out any link, and accepted in full if they guarantee
    every link. These bounds use single precision, widened by the worst-case rounding error.
    Borderline pairs are verified in double precision.
    """
    left, right = trees
    left_normalized, right_normalized = (
        normalize_vectors(side).astype(np.float32) for side in vectors
    )
    error_bound = (left_normalized.shape[1] + 4) * float(np.finfo(np.float32).eps)
    max_distance = float(chord_distance(threshold))

    def verify_pairs(
        left_idx: np.ndarray, right_idx: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        a, b = vectors[0][left_idx], vectors[1][right_idx]
        linked = (a * b).sum(1) / np.sqrt((a * a).sum(1) * (b * b).sum(1)) >= threshold
        return (
            left_idx[linked],
            left_idx[linked] + 1,
            right_idx[linked],
            right_idx[linked] + 1,
        )

    root = np.zeros(1, np.int64)
    stack = [(root, root, np.ones((1, 1), bool))]
    while stack:
        left_nodes, right_nodes, candidate_mask = stack.pop()
        if len(left_nodes) > _NODES_PER_STEP:
            halves = zip(
                np.array_split(left_nodes, 2), np.array_split(candidate_mask, 2)
            )
            stack += ((nodes, right_nodes, mask) for nodes, mask in halves)
            continue

        cosines = (
            left_normalized[left.starts[left_nodes]]
            @ right_normalized[right.starts[right_nodes]].T
        )
        left_radii = left.radii[left_nodes]
        right_radii = right.radii[right_nodes]
        left_is_leaf = _subtree_size(left, left_nodes) == 1
        right_is_leaf = _subtree_size(right, right_nodes) == 1
        i, j = np.divmod(
            np.flatnonzero(cosines >= threshold - error_bound), len(right_nodes)
        )
        is_candidate = candidate_mask[i, j]
        i, j = i[is_candidate], j[is_candidate]
        centre_distances = chord_distance(
            cosines[i, j].astype(np.float64) - error_bound
        )
        fully_linked = (
            centre_distances + left_radii[i] + right_radii[j]
            <= max_distance - DISTANCE_TOLERANCE
        )
        a, b = left_nodes[i[fully_linked]], right_nodes[j[fully_linked]]
        yield left.starts[a], left.ends[a], right.starts[b], right.ends[b]
        borderline = ~fully_linked & left_is_leaf[i] & right_is_leaf[j]
        yield verify_pairs(
            left.starts[left_nodes[i[borderline]]],
            right.starts[right_nodes[j[borderline]]],
        )
        candidate_mask[i[fully_linked], j[fully_linked]] = False

        # For each undecided pair, expand the node with the larger radius into its children.
        radii = left_radii[~left_is_leaf, None]
        expand_mask = candidate_mask[~left_is_leaf] & (
            right_is_leaf | (radii >= right_radii)
        )
        expand_mask &= _is_within(
            cosines[~left_is_leaf], radii + right_radii + max_distance, error_bound
        )
        stack += _expand_children(
            left, left_nodes[~left_is_leaf], right_nodes, expand_mask
        )
        radii = right_radii[~right_is_leaf, None]
        expand_mask = candidate_mask.T[~right_is_leaf] & (
            left_is_leaf | (radii > left_radii)
        )
        expand_mask &= _is_within(
            cosines.T[~right_is_leaf], radii + left_radii + max_distance, error_bound
        )
        for children, other_nodes, child_mask in _expand_children(
            right, right_nodes[~right_is_leaf], left_nodes, expand_mask
        ):
            stack.append((other_nodes, children, child_mask.T))


def _build_greedy_net(unit_vectors: np.ndarray, radius: float) -> Iterator[np.ndarray]:
    """Greedily partition the vectors into groups within the next lower scale of their first member."""
    if radius < DISTANCE_TOLERANCE:
        yield from np.arange(len(unit_vectors))[:, None]
        return
    scale = 2.0 ** (np.ceil(np.log2(radius - DISTANCE_TOLERANCE / 2)) - 1)
    is_near = unit_vectors @ unit_vectors.T >= 1 - scale**2 / 2
    np.fill_diagonal(is_near, True)
    is_unassigned = np.ones(len(unit_vectors), bool)
    for centre in range(len(unit_vectors)):
        if is_unassigned[centre]:
            covered = np.flatnonzero(is_near[centre] & is_unassigned)
            is_unassigned[covered] = False
            yield covered


def _is_within(
    cosines: np.ndarray, max_distances: np.ndarray, error_bound: float
) -> np.ndarray:
    return cosines >= 1 - error_bound - (max_distances + DISTANCE_TOLERANCE) ** 2 / 2


def _expand_children(
    tree: CoverTree,
    parents: np.ndarray,
    other_nodes: np.ndarray,
    candidate_mask: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Expand `parents` into blocks of (children, other tree's nodes, mask of pairs to compare)."""
    rows = candidate_mask.any(axis=1)
    columns = candidate_mask.any(axis=0)
    parents = parents[rows]
    other_nodes = other_nodes[columns]
    candidate_mask = candidate_mask[rows][:, columns]
    if candidate_mask.size > _MAX_SPARSITY * np.count_nonzero(candidate_mask):
        for block_parents, block_mask in zip(
            np.array_split(parents, 2), np.array_split(candidate_mask, 2)
        ):
            yield from _expand_children(tree, block_parents, other_nodes, block_mask)
    elif candidate_mask.size:
        ends = tree.children[parents + 1]
        child_counts = ends - tree.children[parents]
        children = np.repeat(ends - child_counts.cumsum(), child_counts) + np.arange(
            child_counts.sum()
        )
        yield children, other_nodes, np.repeat(candidate_mask, child_counts, axis=0)


def _subtree_size(tree: CoverTree, nodes: np.ndarray) -> np.ndarray:
    return tree.ends[nodes] - tree.starts[nodes]
