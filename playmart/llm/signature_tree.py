"""Set similarity join within a single task, using dual-tree traversal of signature trees."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from playmart.llm.arrays import Ragged


def can_meet_threshold(overlap, min_left_size, min_right_size, threshold_pct: int):
    """Check if the Jaccard threshold is reachable given a maximum overlap and minimum set sizes.

    Accepts numbers or columns. The check is exact given two sets' actual sizes and overlap.
    """
    return (
        (100 * overlap >= threshold_pct * (min_left_size + min_right_size - overlap))
        & (100 * overlap >= threshold_pct * min_left_size)
        & (100 * overlap >= threshold_pct * min_right_size)
    )


@dataclass(slots=True)
class Node:
    """A subtree of sets, with the OR of their bitmaps, their size range and a representative."""

    bitmap: int
    smallest: int
    largest: int
    member: int
    children: tuple["Node", ...] = ()
    # Whether all sets in the subtree are known to be in the same connected component.
    united: bool = True


class SignatureJoin:
    """Finds pairs of similar sets, given each set's size and potentially shared tokens.

    Every token that occurs in at least two sets gets its own bit, so leaf overlaps are exact.
    If `components` provides a label per set, only edges that merge two components are emitted,
    and node pairs that are already connected are pruned.
    """

    def __init__(
        self,
        tokens: Ragged,
        sizes: Sequence[int],
        threshold_pct: int,
        components: Sequence[int] | None = None,
    ):
        self._percent = threshold_pct
        self._leaves = [
            Node(bitmap, size, size, member)
            for member, (bitmap, size) in enumerate(zip(_build_bitmaps(tokens), sizes))
        ]
        roots = {}
        self._parents = components and [
            roots.setdefault(c, i) for i, c in enumerate(components)
        ]

    def tree(self, members: Sequence[int]) -> Node:
        """Build a balanced tree with leaves ordered by set size, then by token bitmap."""
        leaves = (self._leaves[member] for member in members)
        return _build_tree(
            sorted(leaves, key=lambda leaf: (leaf.smallest, leaf.bitmap))
        )

    def within(self, node: Node) -> Iterator[tuple[int, int, int]]:
        """Yield (member, member, overlap) for similar pairs within one tree."""
        if node.children:
            for child in node.children:
                yield from self.within(child)
            yield from self.between(*node.children)

    def between(self, left: Node, right: Node) -> Iterator[tuple[int, int, int]]:
        """Yield (member, member, overlap) for similar pairs across two trees."""
        if self._parents and self._are_connected(left, right):
            return
        overlap = min(
            (left.bitmap & right.bitmap).bit_count(), left.largest, right.largest
        )
        if not can_meet_threshold(
            overlap, left.smallest, right.smallest, self._percent
        ):
            return
        if left.children or right.children:
            for left_subtree in left.children or (left,):
                for right_subtree in right.children or (right,):
                    yield from self.between(left_subtree, right_subtree)
            return
        if self._parents:
            self._parents[self._root(left.member)] = self._root(right.member)
        yield left.member, right.member, overlap

    def _are_connected(self, left: Node, right: Node) -> bool:
        for node in (left, right):
            if not node.united:
                left_child, right_child = node.children
                node.united = self._are_one(left_child, right_child)
        return self._are_one(left, right)

    def _are_one(self, left: Node, right: Node) -> bool:
        return (
            left.united
            and right.united
            and self._root(left.member) == self._root(right.member)
        )

    def _root(self, member: int) -> int:
        parents = self._parents
        while parents[member] != member:
            parents[member] = parents[parents[member]]
            member = parents[member]
        return member


def _build_tree(leaves: list[Node]) -> Node:
    if len(leaves) == 1:
        return leaves[0]
    left = _build_tree(leaves[: len(leaves) // 2])
    right = _build_tree(leaves[len(leaves) // 2 :])
    bitmap = left.bitmap | right.bitmap
    return Node(
        bitmap, left.smallest, right.largest, left.member, (left, right), united=False
    )


def _build_bitmaps(tokens: Ragged) -> Iterator[int]:
    _, indices, counts = np.unique(
        tokens.values, return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    positions = Ragged(np.cumsum(is_shared)[indices] - 1, tokens.lengths).where(
        is_shared[indices]
    )
    num_bits = np.count_nonzero(is_shared)
    for row in positions.rows():
        bits = np.zeros(num_bits, bool)
        bits[row] = True
        yield int.from_bytes(np.packbits(bits), "big")
