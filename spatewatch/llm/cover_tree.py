"""Cover trees of unit vectors (Beygelzimer et al., 2006), with a dual-tree search for similar pairs."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from spatewatch.llm.batches import concat_ranges

# Distances computed from dot products lose precision near 0. Every bound is padded by more than that error.
DISTANCE_TOLERANCE = 1e-6

_MIN_RADIUS = 2.0**-10
_NODE_BATCH_SIZE = 128

Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def chord_distance(cosines: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def may_hold_pairs(
    cosines: np.ndarray, radii: np.ndarray, other_radii: np.ndarray, threshold: float
) -> np.ndarray:
    """Return which pairs of balls may contain points that meet ``threshold``, given their centres' cosines."""
    max_distance = (radii + chord_distance(threshold) + DISTANCE_TOLERANCE)[
        :, None
    ] + other_radii
    return 2 - 2 * cosines <= max_distance * max_distance


@dataclass(frozen=True)
class Level:
    """One level of a cover tree. Node ``i`` is the point ``centres[i]``, with all descendants within ``radii[i]``.
    Its children are nodes ``child_bounds[i]`` to ``child_bounds[i + 1]`` (exclusive) of the next level.
    """

    centres: np.ndarray
    radii: np.ndarray
    child_bounds: np.ndarray

    def children(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(
            self.child_bounds[nodes],
            self.child_bounds[nodes + 1] - self.child_bounds[nodes],
        )


class CoverTree:
    """Tree whose centres at level ``k`` are more than ``2 / 2**k`` apart and cover all points within that radius.

    Each centre is its own first child, so the levels are nested. At the leaf level every point is a node.
    """

    def __init__(self, points: np.ndarray):
        self.points = points
        self.levels: list[Level] = []
        order = np.arange(len(points))
        offsets = np.array([0, len(points)])
        radius = 2.0
        while not self.levels or len(self.levels[-1].centres) < len(points):
            centres, radius = order[offsets[:-1]], radius / 2
            distances = np.linalg.norm(
                points[order] - points[np.repeat(centres, np.diff(offsets))], axis=1
            )
            radii = np.maximum.reduceat(distances, offsets[:-1])
            is_child_start = np.full(len(points) + 1, radius < _MIN_RADIUS)
            is_child_start[offsets] = True
            for start, stop in zip(
                offsets[:-1][radii > radius], offsets[1:][radii > radius]
            ):
                parents = _assign_centres(points[order[start:stop]], radius)
                parent_order = np.argsort(parents, kind="stable")
                order[start:stop] = order[start:stop][parent_order]
                is_child_start[start + 1 : stop] |= np.diff(parents[parent_order]) > 0
            next_offsets = np.flatnonzero(is_child_start)
            self.levels.append(
                Level(centres, radii, np.searchsorted(next_offsets, offsets))
            )
            offsets = next_offsets

    def level(self, depth: int) -> Level:
        return self.levels[min(depth, len(self.levels) - 1)]


def find_similar_pairs(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[Pairs]:
    """Yield all pairs of left and right points with cosine similarity of at least ``threshold``, in batches.

    Each batch is a tuple of left indices, right indices and cosines. Both trees are traversed together,
    and a node pair is pruned as soon as its covering radii rule out any match among its descendants.
    A self-join yields each pair of distinct points once.
    """
    max_depth = max(len(left.levels), len(right.levels)) - 1

    def traverse(
        depth: int, left_nodes: np.ndarray, right_nodes: np.ndarray
    ) -> Iterator[Pairs]:
        left_level = left.level(depth)
        right_level = right.level(depth)
        right_points = right.points[right_level.centres[right_nodes]]
        right_radii = right_level.radii[right_nodes]
        for batch in np.array_split(
            left_nodes, math.ceil(len(left_nodes) / _NODE_BATCH_SIZE)
        ):
            start = np.searchsorted(right_nodes, batch[0]) if left is right else 0
            cosines = left.points[left_level.centres[batch]] @ right_points[start:].T
            if depth == max_depth:
                rows, columns = np.nonzero(cosines >= threshold)
                left_ids = batch[rows]
                right_ids = right_nodes[start + columns]
                keep = left_ids < right_ids if left is right else slice(None)
                yield left_level.centres[left_ids[keep]], right_level.centres[
                    right_ids[keep]
                ], cosines[rows, columns][keep]
            elif (
                is_candidate := may_hold_pairs(
                    cosines, left_level.radii[batch], right_radii[start:], threshold
                )
            ).any():
                left_ids = batch[is_candidate.any(axis=1)]
                right_ids = right_nodes[start:][is_candidate.any(axis=0)]
                yield from traverse(
                    depth + 1,
                    left_level.children(left_ids),
                    right_level.children(right_ids),
                )

    return traverse(0, np.array([0]), np.array([0]))


def _assign_centres(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point to the first centre within ``radius``. A point becomes a centre if no earlier one covers it."""
    parents = np.empty(len(points), np.int64)
    uncovered = np.arange(len(points))
    min_cosine = 1 - radius * radius / 2
    while len(uncovered):
        candidates = uncovered[:_NODE_BATCH_SIZE]
        earlier_neighbours = np.tril(
            points[candidates] @ points[candidates].T >= min_cosine, -1
        )
        is_centre = np.ones(len(candidates), bool)
        for i in np.flatnonzero(earlier_neighbours.any(axis=1)):
            is_centre[i] = not is_centre[earlier_neighbours[i]].any()
        centres = candidates[is_centre]
        within_radius = points[uncovered] @ points[centres].T >= min_cosine
        is_covered = within_radius.any(axis=1)
        parents[uncovered[is_covered]] = centres[
            within_radius[is_covered].argmax(axis=1)
        ]
        uncovered = uncovered[~is_covered]
    return parents
