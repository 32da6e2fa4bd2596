"""Cover trees over normalised vectors (Beygelzimer, Kakade and Langford, ICML 2006), with dual-tree traversal.

Distance is the chord distance between unit vectors, a metric that decreases as cosine similarity increases.
A node's children cover its points with balls of half its radius, their centres are separated by more than that, and
the first child shares its parent's centre. Levels with no split are skipped.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from quotemill.llm.batches import ragged_range

# Exceeds the rounding error of a sum of three chord distances. Bounds are widened by this so they never decide a near tie.
TOLERANCE = 1e-5
_NODES_PER_STEP = 128


def chord_distance(cosine: np.ndarray | float) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


class CoverTree(NamedTuple):
    """An array-backed cover tree, with points stored in tree order and the root at node 0.

    A node covers the points in ``[start, stop)``. The first is its centre, and ``reach`` is the distance to the
    furthest. Its children are a contiguous range of nodes, and a leaf (a single point) is its own only child.
    """

    vectors: np.ndarray
    norms: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    reach: np.ndarray
    first_child: np.ndarray
    children: np.ndarray

    def is_point(self, nodes: np.ndarray) -> np.ndarray:
        return self.first_child[nodes] == nodes

    def below(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the children of ``nodes`` and, for each child, the index of its parent in ``nodes``."""
        counts = self.children[nodes]
        return ragged_range(self.first_child[nodes], counts), np.repeat(
            np.arange(len(nodes)), counts
        )


def _greedy_cover(unit_vectors: np.ndarray, radius: float) -> np.ndarray:
    """Return each point's centre index. A point not covered by an earlier centre becomes a new centre."""
    centres = np.full(len(unit_vectors), -1)
    while len(unassigned := np.flatnonzero(centres < 0)):
        within_radius = (
            unit_vectors[unassigned[:_NODES_PER_STEP]] @ unit_vectors[unassigned].T
            >= 1 - radius * radius / 2
        )
        for point, covered in zip(unassigned, within_radius):
            if centres[point] < 0:
                covered = unassigned[covered]
                centres[covered[centres[covered] < 0]] = centres[point] = point
    return centres


def build_tree(vectors: np.ndarray) -> tuple[CoverTree, np.ndarray]:
    """Build a cover tree from one or more non-zero vectors, and return it with the permutation into tree order."""
    norms = np.linalg.norm(vectors, axis=1)
    unit_vectors = vectors / norms[:, None]
    order = np.arange(len(vectors))
    nodes, node_attrs = [(0, len(vectors), 2.0)], []
    for node_id, (start, stop, radius) in enumerate(nodes):
        if stop - start == 1:
            node_attrs.append((0.0, node_id, 1))
            continue
        points = unit_vectors[order[start:stop]]
        max_distance, radius = (
            float(chord_distance((points @ points[0]).min())),
            radius / 2,
        )
        while radius >= max(max_distance, TOLERANCE):
            radius /= 2
        centres = (
            _greedy_cover(points, radius)
            if radius >= TOLERANCE
            else np.arange(len(points))
        )
        centre_order = np.argsort(centres, kind="stable")
        order[start:stop] = order[start:stop][centre_order]
        offsets = [
            start,
            *(start + 1 + np.flatnonzero(np.diff(centres[centre_order]))).tolist(),
            stop,
        ]
        node_attrs.append((max_distance, len(nodes), len(offsets) - 1))
        nodes += [
            (child_start, child_stop, radius)
            for child_start, child_stop in zip(offsets, offsets[1:])
        ]
    starts, stops, _ = map(np.array, zip(*nodes))
    return (
        CoverTree(
            vectors[order],
            norms[order],
            starts,
            stops,
            *map(np.array, zip(*node_attrs)),
        ),
        order,
    )


def _unit_vectors_float32(tree: CoverTree) -> np.ndarray:
    return (tree.vectors / tree.norms[:, None]).astype(np.float32)


def _exact_cosines(
    left: CoverTree,
    right: CoverTree,
    left_idx: np.ndarray,
    right_idx: np.ndarray,
    mask: np.ndarray,
) -> np.ndarray:
    """Return double-precision cosines for the point pairs selected by ``mask``, in row-major order."""
    rows, columns = mask.any(axis=1), mask.any(axis=0)
    left_idx = left_idx[rows]
    right_idx = right_idx[columns]
    mask = mask[rows].compress(columns, axis=1)
    dot_products = left.vectors[left_idx] @ right.vectors[right_idx].T
    return (
        dot_products[mask]
        / np.outer(left.norms[left_idx], right.norms[right_idx])[mask]
    )


def find_linked_nodes(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (left, right) node pairs that cover every point pair with cosine similarity of at least ``threshold``.

    Every point pair in a yielded node pair meets the threshold, and no point pair is covered twice. A node pair is
    pruned if its balls are too far apart, yielded if they are close enough, and otherwise expanded into its child
    pairs. In a self-join, where both trees are the same object, each pair appears in one order only and a node may be
    paired with itself.

    Pruning uses single-precision cosines with a margin that exceeds their rounding error. The decision to yield a
    pair is always made in double precision.
    """
    max_distance = chord_distance(threshold)
    root = np.zeros(1, int)
    margin = (left.vectors.shape[1] + 32) * np.finfo(np.float32).eps
    left_f32 = _unit_vectors_float32(left)
    right_f32 = _unit_vectors_float32(right)
    # Two balls can contain a matching pair only if the cosine of their centres is >= 1 - (left_span + right_span) ** 2.
    left_span, right_span = (
        np.float32(radii / np.sqrt(2))
        for radii in (left.reach + max_distance + TOLERANCE, right.reach)
    )
    stack = [(root, root, np.ones((1, 1), bool))]
    while stack:
        rows, columns, active = stack.pop()
        left_centres = left.start[rows]
        right_centres = right.start[columns]
        approx_cosines = left_f32[left_centres] @ right_f32[right_centres].T
        active &= (
            approx_cosines + np.add.outer(left_span[rows], right_span[columns]) ** 2
            >= 1 - margin
        )
        if left is right and left_centres.max() > right_centres.min():
            active &= left_centres[:, None] <= right_centres
        candidates = active & (approx_cosines >= threshold - margin)
        row_idx, column_idx = np.divmod(np.flatnonzero(candidates), len(columns))
        left_nodes = rows[row_idx]
        right_nodes = columns[column_idx]
        cosines = _exact_cosines(left, right, left_centres, right_centres, candidates)
        both_leaves = left.is_point(left_nodes) & right.is_point(right_nodes)
        all_in_range = (
            chord_distance(cosines)
            + left.reach[left_nodes]
            + right.reach[right_nodes]
            + TOLERANCE
            <= max_distance
        )
        linked = np.where(
            both_leaves,
            (cosines >= threshold) | (left is right) & (left_nodes == right_nodes),
            all_in_range,
        )
        yield left_nodes[linked], right_nodes[linked]
        active[row_idx[linked], column_idx[linked]] = False
        # Leaf-leaf pairs are now resolved. The remaining pairs form two blocks, which are small in a shallow tree.
        internal_rows = ~left.is_point(rows)
        internal_columns = ~right.is_point(columns)
        leaf_internal_pairs = active[~internal_rows].compress(internal_columns, axis=1)
        stack += _iter_child_blocks(
            left, right, rows[internal_rows], columns, active[internal_rows]
        )
        stack += _iter_child_blocks(
            left,
            right,
            rows[~internal_rows],
            columns[internal_columns],
            leaf_internal_pairs,
        )


def _iter_child_blocks(
    left: CoverTree,
    right: CoverTree,
    left_nodes: np.ndarray,
    right_nodes: np.ndarray,
    pair_mask: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Expand the node pairs in ``pair_mask`` into blocks of (left children, right children, mask of pairs to visit)."""
    active_left = np.flatnonzero(pair_mask.any(axis=1))
    active_right = np.flatnonzero(pair_mask.any(axis=0))
    (rows, row_parents), (columns, column_parents) = left.below(
        left_nodes[active_left]
    ), right.below(right_nodes[active_right])
    for offset in range(0, len(rows), _NODES_PER_STEP):
        block = slice(offset, offset + _NODES_PER_STEP)
        parents, parent_of_row = np.unique(
            active_left[row_parents[block]], return_inverse=True
        )
        block_mask = pair_mask[parents].take(active_right[column_parents], axis=1)
        column_mask = block_mask.any(axis=0)
        if left is right:
            column_mask &= right.start[columns] >= left.start[rows[block]].min()
        if column_mask.any():
            yield rows[block], columns[column_mask], block_mask.compress(
                column_mask, axis=1
            )[parent_of_row]
