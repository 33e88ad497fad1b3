"""Signature trees over a bounded number of sets, with dual-tree traversal within a single task.

A set's signature is a bitmap with one bit for each token that it shares with any other input set. Each node
stores the bitwise OR of the bitmaps in its subtree and the range of their set sizes. These bound the overlap of
any pair from two nodes, so node pairs that cannot meet the threshold are pruned. Every token has its own bit, so
the overlaps computed from the set bitmaps at the leaves are exact.
"""

from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

_LEAF_SETS = 16


class Node(NamedTuple):
    """A tree node covering the sets at row indices ``members``; ``most_shared`` is their maximum bitmap popcount."""

    members: np.ndarray
    bitmap: np.ndarray
    smallest: int
    largest: int
    most_shared: int
    children: tuple["Node", ...]


def merge_similar_labels(
    sets: Sequence[np.ndarray],
    sides: np.ndarray,
    labels: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Merge the ``labels`` of sets whose Jaccard similarity meets ``threshold``, keeping the smallest label.

    Sets on side -1 are compared with those on side 1, and sets on side 0 with each other. Node pairs whose sets
    already have the same label are skipped, so the number of comparisons for a group of near-duplicates is
    roughly linear in its size.
    """
    labels = labels.copy()
    for leaf_matches in _traverse(
        sets, sides, threshold, is_done=lambda members: np.ptp(labels[members]) == 0
    ):
        _merge_labels(labels, *leaf_matches)
    return labels


def count_neighbours(
    sets: Sequence[np.ndarray],
    sides: np.ndarray,
    weights: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Sum the ``weights`` of each set's similar neighbours, over the pairs that :func:`merge_similar_labels` covers."""
    counts = np.zeros(len(sets), np.int64)
    for left, right, linked in _traverse(
        sets, sides, threshold, is_done=lambda _: False
    ):
        pairs = np.triu(linked, 1) if left is right else linked
        counts[left] += pairs @ weights[right]
        counts[right] += weights[left] @ pairs
    return counts


def _traverse(
    sets: Sequence[np.ndarray],
    sides: np.ndarray,
    threshold: Fraction,
    is_done: Callable[[np.ndarray], bool],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the members of each unpruned leaf pair, with a boolean matrix of the pairs that meet ``threshold``."""
    if sides.min() != -sides.max():
        return
    sizes = np.array([len(tokens) for tokens in sets])
    bitmaps, first_bits = _signatures(sets, sizes)
    # The first shared token is a MinHash, so sorting by it groups similar sets and keeps node bitmaps sparse.
    order = np.lexsort((sizes, first_bits))
    roots = [
        _build_tree(order[sides[order] == side], bitmaps, sizes)
        for side in np.unique(sides)
    ]

    stack = [(roots[0], roots[-1])]
    while stack:
        left, right = stack.pop()
        if not _may_link(left, right, threshold) or is_done(
            np.append(left.members, right.members)
        ):
            continue
        if left is right and left.children:
            first, second = left.children
            stack += [(first, second), (second, second), (first, first)]
        elif left.children or right.children:
            stack += [
                (a, b)
                for a in left.children or [left]
                for b in right.children or [right]
            ]
        else:
            overlaps = np.bitwise_count(
                bitmaps[left.members, None] & bitmaps[right.members]
            ).sum(2, dtype=np.int64)
            linked = _meets_threshold(
                overlaps, sizes[left.members, None], sizes[right.members], threshold
            )
            yield left.members, right.members, linked


def _may_link(left: Node, right: Node, threshold: Fraction) -> bool:
    """Check whether any pair could meet ``threshold``, given the nodes' size ranges and overlap upper bound."""
    size_upper_bound = min(left.largest, right.largest)
    size_lower_bound = max(left.smallest, right.smallest)
    if (
        size_upper_bound * threshold.denominator
        < size_lower_bound * threshold.numerator
    ):
        return False
    max_overlap = min(
        left.most_shared,
        right.most_shared,
        int(np.bitwise_count(left.bitmap & right.bitmap).sum()),
    )
    return _meets_threshold(max_overlap, left.smallest, right.smallest, threshold)


def _meets_threshold[T: (int, np.ndarray)](
    overlap: T, size: T, other_size: T, threshold: Fraction
) -> T:
    return (
        overlap * threshold.denominator
        >= (size + other_size - overlap) * threshold.numerator
    )


def _signatures(
    sets: Sequence[np.ndarray], sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's bitmap as a row of 64-bit words, and the index of its first set bit."""
    _, token_ids, token_counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = (token_counts > 1)[token_ids]
    rows = np.repeat(np.arange(len(sets)), sizes)[is_shared]
    bits = (np.cumsum(token_counts > 1) - 1)[token_ids[is_shared]]
    bitmaps = np.zeros((len(sets), bits.max(initial=0) // 64 + 1), np.uint64)
    np.add.at(
        bitmaps.reshape(-1),
        rows * bitmaps.shape[1] + bits // 64,
        1 << (bits % 64).astype(np.uint64),
    )
    first_bits = np.full(len(sets), len(token_counts))
    np.minimum.at(first_bits, rows, bits)
    return bitmaps, first_bits


def _build_tree(members: np.ndarray, bitmaps: np.ndarray, sizes: np.ndarray) -> Node:
    if len(members) <= _LEAF_SETS:
        leaf_bitmaps = bitmaps[members]
        leaf_sizes = sizes[members].tolist()
        most_shared = int(np.bitwise_count(leaf_bitmaps).sum(axis=1).max())
        return Node(
            members,
            np.bitwise_or.reduce(leaf_bitmaps),
            min(leaf_sizes),
            max(leaf_sizes),
            most_shared,
            (),
        )
    left, right = (
        _build_tree(half, bitmaps, sizes) for half in np.array_split(members, 2)
    )
    return Node(
        members,
        left.bitmap | right.bitmap,
        min(left.smallest, right.smallest),
        max(left.largest, right.largest),
        max(left.most_shared, right.most_shared),
        (left, right),
    )


def _merge_labels(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray, linked: np.ndarray
) -> None:
    for row in np.flatnonzero(
        (linked & (labels[left, None] != labels[right])).any(axis=1)
    ):
        min_label, *other_labels = sorted(
            {labels[left[row]], *labels[right[linked[row]]]}
        )
        for label in other_labels:
            labels[labels == label] = min_label
