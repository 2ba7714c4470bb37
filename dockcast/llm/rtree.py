"""Set similarity self-join using an R-tree over count vectors (Zhang et al., 2020).

Tokens are hashed into buckets, and each set is represented by its vector of per-bucket counts. Within
a bucket, two sets share at most the smaller count, so the sum of the element-wise minima is an upper bound
on their overlap. The same sum over the upper corners of two bounding boxes bounds every pair inside them.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import combinations_with_replacement, product
from typing import NamedTuple

import numpy as np

_LEAF_SIZE = 32
_FAN_OUT = 4


class _Node(NamedTuple):
    """An R-tree node with the upper corner of its members' bounding box and the range of their set sizes."""

    members: np.ndarray
    corner: np.ndarray
    least_size: int
    most_size: int
    children: list["_Node"]


class CountTree:
    """An R-tree, bulk-loaded top-down, over non-empty sets given as sorted arrays of hashes."""

    def __init__(
        self, sets: list[np.ndarray], threshold: Fraction, n_buckets: int = 128
    ):
        self._sets, self._threshold = sets, threshold
        self._sizes = np.array([len(tokens) for tokens in sets])
        self._points = np.array(
            [np.bincount(tokens % n_buckets, minlength=n_buckets) for tokens in sets],
            np.int32,
        )
        self._root = self._load(np.arange(len(sets)))

    def links(self) -> Iterator[tuple[int, int, float]]:
        """Yield each pair of sets that meets the threshold once, with its Jaccard similarity."""
        for first, second in self._survivors(self._root, self._root, lambda *_: False):
            if (similarity := self._verify(first, second)) is not None:
                yield first, second, similarity

    def roots(self) -> np.ndarray:
        """Return the smallest index in each set's connected component. Already connected pairs are skipped."""
        roots = np.arange(len(self._sets))

        def are_connected(left: _Node, right: _Node) -> bool:
            return np.ptp(roots[np.concatenate([left.members, right.members])]) == 0

        for first, second in self._survivors(self._root, self._root, are_connected):
            if (
                roots[first] != roots[second]
                and self._verify(first, second) is not None
            ):
                roots[roots == max(roots[first], roots[second])] = min(
                    roots[first], roots[second]
                )
        return roots

    def _load(self, members: np.ndarray) -> _Node:
        points = self._points[members]
        sizes = self._sizes[members]
        children = []
        if len(members) > _LEAF_SIZE:
            axes = np.column_stack([sizes, points])
            sorted_members = members[
                axes[:, axes.var(axis=0).argmax()].argsort(kind="stable")
            ]
            n_children = min(_FAN_OUT, -(-len(members) // _LEAF_SIZE))
            children = [
                self._load(part) for part in np.array_split(sorted_members, n_children)
            ]
        return _Node(members, points.max(axis=0), sizes.min(), sizes.max(), children)

    def _is_enough(self, overlap, total_size):
        return (
            overlap * self._threshold.denominator
            >= (total_size - overlap) * self._threshold.numerator
        )

    def _survivors(
        self, left: _Node, right: _Node, prune: Callable[[_Node, _Node], bool]
    ) -> Iterator[tuple[int, int]]:
        """Yield candidate pairs, one member from each node, that the overlap upper bound cannot rule out."""
        max_overlap = min(
            np.minimum(left.corner, right.corner).sum(), left.most_size, right.most_size
        )
        if not self._is_enough(
            max_overlap, left.least_size + right.least_size
        ) or prune(left, right):
            return
        if left is right and left.children:
            for node_pair in combinations_with_replacement(left.children, 2):
                yield from self._survivors(*node_pair, prune)
        elif left.children or right.children:
            for node_pair in product(
                left.children or [left], right.children or [right]
            ):
                yield from self._survivors(*node_pair, prune)
        else:
            max_overlaps = np.minimum(
                self._points[left.members, None], self._points[right.members]
            ).sum(axis=2)
            is_candidate = self._is_enough(
                max_overlaps,
                self._sizes[left.members, None] + self._sizes[right.members],
            )
            rows, columns = np.nonzero(
                np.triu(is_candidate, 1) if left is right else is_candidate
            )
            yield from zip(left.members[rows].tolist(), right.members[columns].tolist())

    def _verify(self, first: int, second: int) -> float | None:
        merged = np.sort(
            np.concatenate([self._sets[first], self._sets[second]]), kind="stable"
        )
        overlap = np.count_nonzero(merged[1:] == merged[:-1])
        return (
            overlap / (len(merged) - overlap)
            if self._is_enough(overlap, len(merged))
            else None
        )
