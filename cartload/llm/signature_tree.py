"""Cluster the sets in one tile by Jaccard similarity, using a dual traversal of signature trees.

Each set has a bitmap signature of its tokens. A tree node stores the bitwise OR of the bitmaps in
its subtree and the range of their set sizes, which give an upper bound on the overlap between sets
under any two nodes. Node pairs are pruned if they cannot reach the threshold or are already in the
same group, so a thousand near-duplicates need only about a thousand comparisons.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from cartload.llm.arrays import sizes_to_segment_ids, runs

MAX_LEAF_SETS = 32
BITS_PER_TOKEN = 8


@dataclass
class Node:
    """A signature tree node that summarises the sets indexed by ``members``.

    ``slack`` is the maximum number of tokens that any member's bitmap loses to bit collisions.
    """

    members: np.ndarray
    bitmap: np.ndarray
    smallest: int
    largest: int
    slack: int
    children: tuple["Node", ...] = ()
    is_united: bool = False


class SignatureJoin:
    """A set similarity join that merges the ``groups`` of matching ``sets``.

    Each set is a non-empty, ascending array of distinct tokens. ``links`` holds the original group
    ids and the similarity of each matched pair. If ``merges`` is false, the groups are left
    unchanged, so every similar pair across different groups is reported.
    """

    def __init__(
        self,
        sets: Sequence[np.ndarray],
        groups: np.ndarray,
        threshold: Fraction,
        merges: bool = True,
    ) -> None:
        self.groups = groups.copy()
        self.links: list[tuple[int, int, float]] = []
        self.comparisons = 0
        self._given_groups, self._merges = groups, merges
        self._sets = sets
        self._sizes = np.array([len(tokens) for tokens in sets])
        self._part, self._whole = threshold.as_integer_ratio()
        self._bitmaps, self._slack = _build_signatures(sets, self._sizes)

    def tree(self, members: np.ndarray) -> Node:
        """Build a tree over ``members``, ordered by size class and then by smallest token."""
        min_tokens = np.array([self._sets[member][0] for member in members])
        size_class = (2 * np.log2(self._sizes[members])).astype(int)
        return self._node(members[np.lexsort((min_tokens, size_class))])

    def traverse(self, left: Node, right: Node) -> None:
        """Link similar sets across two subtrees. Pass the same node twice for a self-join."""
        if self._are_united(left, right) or not self._may_link(left, right):
            return
        if left is right and left.children:
            first, second = left.children
            for pair in ((first, first), (second, second), (first, second)):
                self.traverse(*pair)
        elif left.children or right.children:
            smaller, larger = sorted((left, right), key=lambda node: len(node.members))
            for child in larger.children:
                self.traverse(smaller, child)
        else:
            self._link_leaves(left.members, right.members, is_same=left is right)

    def _node(self, members: np.ndarray) -> Node:
        mid = len(members) // 2
        is_leaf = len(members) <= MAX_LEAF_SETS
        children = (
            () if is_leaf else (self._node(members[:mid]), self._node(members[mid:]))
        )
        bitmaps = (
            self._bitmaps[members] if is_leaf else [child.bitmap for child in children]
        )
        sizes = self._sizes[members]
        slack = self._slack[members].max()
        return Node(
            members,
            np.bitwise_or.reduce(bitmaps),
            sizes.min(),
            sizes.max(),
            slack,
            children,
        )

    def _suffices(self, overlap, size_sum):
        """Check whether two sets with this overlap and combined size meet the Jaccard threshold."""
        return self._whole * overlap >= self._part * (size_sum - overlap)

    def _are_united(self, left: Node, right: Node) -> bool:
        group = self.groups[left.members[0]]
        if group != self.groups[right.members[0]]:
            return False
        for node in (left, right):
            node.is_united = node.is_united or bool(
                (self.groups[node.members] == group).all()
            )
        return left.is_united and right.is_united

    def _may_link(self, left: Node, right: Node) -> bool:
        bitmap_bound = _popcount(left.bitmap & right.bitmap) + min(
            left.slack, right.slack
        )
        max_overlap = min(bitmap_bound, left.largest, right.largest)
        return self._suffices(max_overlap, left.smallest + right.smallest)

    def _link_leaves(
        self, left_ids: np.ndarray, right_ids: np.ndarray, is_same: bool
    ) -> None:
        left_column = left_ids[:, None]
        max_overlap = _popcount(self._bitmaps[left_column] & self._bitmaps[right_ids])
        max_overlap += np.minimum(self._slack[left_column], self._slack[right_ids])
        is_candidate = self._suffices(
            max_overlap, self._sizes[left_column] + self._sizes[right_ids]
        )
        is_candidate &= self.groups[left_column] != self.groups[right_ids]
        rows, cols = np.nonzero(
            is_candidate & (left_column < right_ids) if is_same else is_candidate
        )
        for left_id, right_id in zip(
            left_ids[rows].tolist(), right_ids[cols].tolist(), strict=True
        ):
            if self.groups[left_id] != self.groups[right_id]:
                self._compare(left_id, right_id)

    def _compare(self, left_id: int, right_id: int) -> None:
        self.comparisons += 1
        overlap = len(
            np.intersect1d(
                self._sets[left_id], self._sets[right_id], assume_unique=True
            )
        )
        size_sum = self._sizes[left_id] + self._sizes[right_id]
        if not self._suffices(overlap, size_sum):
            return
        group_pair = sorted(self._given_groups[[left_id, right_id]].tolist())
        self.links.append((*group_pair, overlap / (size_sum - overlap)))
        if self._merges:
            target_group, source_group = sorted(
                (self.groups[left_id], self.groups[right_id])
            )
            self.groups[self.groups == source_group] = target_group


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=-1, dtype=np.int64)


def _build_signatures(
    sets: Sequence[np.ndarray], sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each set's bitmap signature and slack (its number of bit collisions).

    Tokens that appear in only one set cannot contribute to an overlap and get no bit. The rest are
    assigned bits by descending frequency, so only the rarest wrap around to bits already in use.
    """
    tokens = np.concatenate(sets)
    order = np.argsort(tokens)
    _, counts = runs(tokens[order])
    set_ids = sizes_to_segment_ids(sizes)[order[np.repeat(counts > 1, counts)]]
    counts = counts[counts > 1]

    width = 64 * (1 + min(len(counts), BITS_PER_TOKEN * len(tokens) // len(sets)) // 64)
    bit_positions = np.empty(len(counts), np.int64)
    bit_positions[np.argsort(-counts)] = np.arange(len(counts)) % width
    is_set = np.zeros((len(sets), width), bool)
    is_set[set_ids, np.repeat(bit_positions, counts)] = True
    bitmaps = np.packbits(is_set, axis=1).view(np.uint64)
    return bitmaps, np.bincount(set_ids, minlength=len(sets)) - _popcount(bitmaps)
