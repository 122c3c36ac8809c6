"""Cover tree construction and dual-tree traversal for bounded blocks of unit vectors.

Level k covers the points with balls of radius 2**(1 - k) centred on a subset of them. A centre remains a centre on
all deeper levels, sibling centres are separated by more than their radius, and every node on the last level is a
singleton. In depth-first order each node is a contiguous range of points starting with its centre, so a tree is
fully described by that order and the level at which each point becomes a centre.
"""

import math
from dataclasses import dataclass

import numpy as np

from donorlens.llm.components import local_connected_components
from donorlens.llm.words import concat_ranges

LAST_LEVEL = 8
# A distance derived from a rounded cosine can be off by 1e-7, so bounds are only trusted beyond this tolerance.
MARGIN = 1e-6


def cosine_to_distance(cosine: float | np.ndarray) -> float | np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def greedy_cover(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Assign each vector to the first centre within ``radius``. An uncovered vector becomes a new centre."""
    centres = np.full(len(vectors), -1)
    for point in range(len(vectors)):
        if centres[point] < 0:
            remaining = centres[point:]
            remaining[
                (remaining < 0)
                & (vectors[point:] @ vectors[point] >= 1 - radius**2 / 2)
            ] = point
            centres[point] = point
    return centres


def build_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the depth-first order of the vectors and, in that order, the level at which each becomes a centre."""
    n_points = len(vectors)
    centres = np.zeros(n_points, np.int64)
    levels = np.full(n_points, LAST_LEVEL)
    levels[0] = 0
    sort_keys = []
    for level in range(1, LAST_LEVEL):
        radius = math.ldexp(2, -level)
        uncovered = np.flatnonzero(
            cosine_to_distance(np.einsum("ij,ij->i", vectors, vectors[centres]))
            > radius
        )
        uncovered = uncovered[np.argsort(centres[uncovered], kind="stable")]
        for siblings in np.split(
            uncovered, np.flatnonzero(np.diff(centres[uncovered])) + 1
        ):
            centres[siblings] = siblings[greedy_cover(vectors[siblings], radius)]
        levels[centres[uncovered]] = level
        sort_keys.append(levels[centres] * n_points + centres)
    order = np.lexsort([levels, *reversed(sort_keys)])
    return order, levels[order]


@dataclass(frozen=True)
class _Nodes:
    """A subset of one level's nodes. ``radius`` is measured from the data and is often far below the level's bound."""

    start: np.ndarray
    size: np.ndarray
    weight: np.ndarray
    radius: np.ndarray

    def __getitem__(self, index: np.ndarray | list[int]) -> "_Nodes":
        return _Nodes(
            self.start[index], self.size[index], self.weight[index], self.radius[index]
        )


class CoverTree:
    """A cover tree built from the output of ``build_tree``. A point's weight is the number of rows it represents."""

    def __init__(
        self, vectors: np.ndarray, weights: np.ndarray, levels: np.ndarray
    ) -> None:
        self.vectors = vectors
        self.levels = []
        for level in range(LAST_LEVEL + 1):
            start = np.flatnonzero(levels <= level)
            size = np.diff(start, append=len(levels))
            distances = np.linalg.norm(
                vectors - vectors[np.repeat(start, size)], axis=1
            )
            radius = np.maximum.reduceat(distances, start)
            self.levels.append(
                _Nodes(start, size, np.add.reduceat(weights, start), radius)
            )

    def children(self, nodes: _Nodes, level: int) -> _Nodes:
        """Return the children of the given nodes at ``level``."""
        next_level = self.levels[level + 1]
        start, end = np.searchsorted(
            next_level.start, [nodes.start, nodes.start + nodes.size]
        )
        return next_level[concat_ranges(start, end - start)]


def link_trees(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Link left and right points with cosine similarity of at least ``min_cosine``, without enumerating the pairs.

    Returns two arrays over the left points followed by the right points: the total weight of each point's neighbours
    in the other tree, and the smallest index in its connected component. A node pair is pruned if its distance bounds
    rule out any match, linked in bulk if they guarantee that all points match, and otherwise expanded to its children.
    """
    max_distance = cosine_to_distance(min_cosine)
    right_offset = len(left.vectors)
    neighbour_counts = np.zeros(right_offset + len(right.vectors), np.int64)
    edges = [np.empty((2, 0), np.int64)]

    def record_links(nodes: _Nodes, weights: np.ndarray, offset: int) -> None:
        nodes = nodes[weights > 0]
        weights = weights[weights > 0]
        points = concat_ranges(nodes.start, nodes.size) + offset
        neighbour_counts[points] += np.repeat(weights, nodes.size)
        edges.append(np.stack([points, np.repeat(nodes.start, nodes.size) + offset]))

    stack = [(0, left.levels[0], right.levels[0])]
    while stack:
        level, left_nodes, right_nodes = stack.pop()
        cosines = left.vectors[left_nodes.start] @ right.vectors[right_nodes.start].T
        excess = cosine_to_distance(cosines) - max_distance
        slack = left_nodes.radius[:, None] + (right_nodes.radius + MARGIN)
        both_singletons = (left_nodes.size == 1)[:, None] & (right_nodes.size == 1)
        is_linked = np.where(both_singletons, cosines >= min_cosine, excess < -slack)
        if is_linked.any():
            record_links(left_nodes, is_linked @ right_nodes.weight, 0)
            record_links(right_nodes, left_nodes.weight @ is_linked, right_offset)
            row, column = np.nonzero(is_linked)
            edges.append(
                np.stack(
                    [left_nodes.start[row], right_nodes.start[column] + right_offset]
                )
            )

        is_candidate = ~(both_singletons | is_linked) & (excess <= slack)
        blocks = [
            ([row], is_candidate[row])
            for row in np.flatnonzero(is_candidate.any(axis=1) & (left_nodes.size > 1))
        ]
        singleton_candidates = is_candidate & (left_nodes.size == 1)[:, None]
        blocks += [
            (singleton_candidates[:, column], [column])
            for column in np.flatnonzero(singleton_candidates.any(axis=0))
        ]
        stack += [
            (
                level + 1,
                left.children(left_nodes[a], level),
                right.children(right_nodes[b], level),
            )
            for a, b in blocks
        ]
    return neighbour_counts, local_connected_components(
        len(neighbour_counts), *np.concatenate(edges, axis=1)
    )
