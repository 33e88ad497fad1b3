"""Linear-time, non-recursive suffix array construction by greedy grouping (Baier, 2016).

Suffixes are first grouped by their leading symbol. Groups are processed in descending order, and each appends its
common prefix to that of its members' previous smaller suffixes. Afterwards, each group contains the suffixes that share
a longest Lyndon prefix, and a single ascending pass sorts the suffixes within each group.

A group's ID is its start index in the suffix array, so IDs sort in the same order as the groups.
"""

from collections import defaultdict
from itertools import chain

import numpy as np

# Sentinel for the position before the text, and the group ID of entries that need no further processing.
_NONE = -1


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of ``symbols``, in lexicographic order of the suffixes."""
    return np.array(_order_groups(*lyndon_groups(symbols)), np.int64)


def lyndon_groups(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """Return each suffix's longest-Lyndon-prefix group and the offset of its previous smaller suffix (-1 if none)."""
    _, ranks, counts = np.unique(symbols, return_inverse=True, return_counts=True)
    starts = np.cumsum(counts) - counts
    by_rank = np.argsort(ranks, stable=True).tolist()
    sizes = dict(zip(starts.tolist(), counts.tolist()))
    # Lazy deletion: a suffix that moves to a new group stays in its old group's list and is skipped there.
    members = {start: by_rank[start : start + size] for start, size in sizes.items()}
    groups = [*starts[ranks].tolist(), _NONE]
    prev_smaller = [_NONE] * len(symbols)

    for group in filter(members.__contains__, reversed(range(len(symbols)))):
        pointer_counts = {}
        for suffix in members.pop(group):
            if groups[suffix] == group:
                prev = suffix - 1
                while groups[prev] >= group:
                    prev = prev_smaller[prev]
                prev_smaller[suffix] = prev
                pointer_counts[prev] = pointer_counts.get(prev, 0) + 1
        pointer_counts.pop(_NONE, None)

        # The more often this group's prefix follows a suffix's own prefix, the higher that suffix ranks in its old group.
        moves_by_count = defaultdict(dict)
        for suffix, count in pointer_counts.items():
            moves_by_count[count].setdefault(groups[suffix], []).append(suffix)
        for count in sorted(moves_by_count, reverse=True):
            for old_group, moved in moves_by_count[count].items():
                sizes[old_group] -= len(moved)
                new_group = old_group + sizes[old_group]
                sizes[new_group], members[new_group] = len(moved), moved
                for suffix in moved:
                    groups[suffix] = new_group
    return groups[:-1], prev_smaller


def _order_groups(groups: list[int], prev_smaller: list[int]) -> list[int]:
    """Sort each group by the suffix that follows the Lyndon prefix, which is smaller and therefore already placed."""
    order = [_NONE] * len(groups)
    next_slot = list(range(len(groups)))
    pending_groups = [*groups, _NONE]
    for next_suffix in chain([len(groups)], order):
        suffix = next_suffix - 1
        while (group := pending_groups[suffix]) != _NONE:
            order[next_slot[group]], pending_groups[suffix] = suffix, _NONE
            next_slot[group] += 1
            suffix = prev_smaller[suffix]
    return order


def prefix_classes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Return a class ID for each suffix. Two suffixes share an ID exactly when their first ``length`` symbols match."""
    ranks = np.unique(symbols, return_inverse=True)[1]
    order = suffix_array(ranks)
    ranks = np.append(ranks, _NONE)
    match_indices = np.arange(1, len(order))
    for offset in range(length):
        current = order[match_indices] + offset
        previous = order[match_indices - 1] + offset
        match_indices = match_indices[ranks[current] == ranks[previous]]
    is_class_start = np.ones(len(order), np.int64)
    classes = np.empty(len(order), np.int64)
    is_class_start[match_indices] = 0
    classes[order] = np.cumsum(is_class_start)
    return classes
