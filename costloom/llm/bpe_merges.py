"""Vectorised byte-pair merging of a batch of words, using contiguous rank arrays.

Short words with the same token count are stored as rows of two matrices: their token ids, and the merge rank of
each adjacent pair. Each step merges the lowest-ranked pair in every row and recomputes the two neighbouring
ranks. The rows are then one token shorter and are processed together with the words of that length.
"""

import heapq
from typing import NamedTuple

import numpy as np
import pandas as pd

from costloom.llm.batches import lengths_to_offsets

# Scanning is quadratic in word length, so words longer than this are merged using a heap.
MAX_SHORT_WORD_LENGTH = 96


class Merges(NamedTuple):
    """BPE merge rules in rank order: pairs packed as ``left << 32 | right`` and the resulting token ids."""

    pairs: pd.Index
    made: np.ndarray

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of ids, or one past the last rank if the pair has no merge rule."""
        indices = self.pairs.get_indexer((left.astype(np.int64) << 32 | right).ravel())
        return (
            np.where(indices < 0, len(self.made), indices)
            .astype(np.int32)
            .reshape(left.shape)
        )


def merge_words(
    symbols: np.ndarray, offsets: np.ndarray, merges: Merges
) -> tuple[np.ndarray, np.ndarray]:
    """Apply all possible merges to each row of a ragged array of ids, lowest rank first and leftmost on ties."""
    symbols = symbols.copy()
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    merged_lengths = lengths.copy()

    for word_idx in np.flatnonzero(lengths > MAX_SHORT_WORD_LENGTH):
        merged_ids = _merge_long_word(
            symbols[offsets[word_idx] : offsets[word_idx + 1]], merges
        )
        symbols[starts[word_idx] : starts[word_idx] + len(merged_ids)] = merged_ids
        merged_lengths[word_idx] = len(merged_ids)

    max_width = lengths.max(initial=1, where=lengths <= MAX_SHORT_WORD_LENGTH)
    words = np.empty(0, np.int64)
    tokens = np.empty((0, max_width), np.int32)
    ranks = np.empty((0, max_width - 1), np.int32)
    for width in range(max_width, 0, -1):
        new_words = np.flatnonzero(lengths == width)
        unmerged = symbols[starts[new_words, None] + np.arange(width)]
        words = np.concatenate([words, new_words])
        tokens = np.concatenate([tokens, unmerged])
        ranks = np.concatenate([ranks, merges.ranks(unmerged[:, :-1], unmerged[:, 1:])])

        can_merge = (ranks < len(merges.made)).any(axis=1)
        finished_words = words[~can_merge]
        symbols[starts[finished_words, None] + np.arange(width)] = tokens[~can_merge]
        merged_lengths[finished_words] = width
        if width > 1:
            words, (tokens, ranks) = words[can_merge], _merge_lowest_rank(
                tokens[can_merge], ranks[can_merge], merges
            )

    in_use = np.arange(len(symbols)) < np.repeat(starts + merged_lengths, lengths)
    return symbols[in_use], lengths_to_offsets(merged_lengths)


def _merge_lowest_rank(
    tokens: np.ndarray, ranks: np.ndarray, merges: Merges
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the lowest-ranked pair in each row. Every row must have at least one mergeable pair."""
    num_rows, width = tokens.shape
    rows = np.arange(num_rows)
    merge_pos = ranks.argmin(axis=1)
    tokens[rows, merge_pos] = merges.made[ranks[rows, merge_pos]]
    tokens = tokens[np.arange(width) != merge_pos[:, None] + 1].reshape(
        num_rows, width - 1
    )
    ranks = ranks[np.arange(width - 1) != merge_pos[:, None]].reshape(
        num_rows, width - 2
    )
    for adjacent_pos in (merge_pos - 1, merge_pos):
        in_bounds = (adjacent_pos >= 0) & (adjacent_pos < width - 2)
        row = rows[in_bounds]
        pair_pos = adjacent_pos[in_bounds]
        ranks[row, pair_pos] = merges.ranks(
            tokens[row, pair_pos], tokens[row, pair_pos + 1]
        )
    return tokens, ranks


def _merge_long_word(word: np.ndarray, merges: Merges) -> list[int]:
    """Merge one word using a linked list of tokens and a heap of pairs, in the same order as the vectorised path."""
    no_merge_rank = len(merges.made)
    length = len(word)
    tokens: list[int | None] = word.tolist()
    ranks = [*merges.ranks(word[:-1], word[1:]).tolist(), no_merge_rank]
    prev_pos = list(range(-1, length))
    next_pos = list(range(1, length + 1))
    heap = sorted(
        rank * length + pos for pos, rank in enumerate(ranks) if rank != no_merge_rank
    )

    def update_rank(pos: int) -> None:
        ranks[pos] = no_merge_rank
        if (
            next_pos[pos] < length
            and (pair := tokens[pos] << 32 | tokens[next_pos[pos]]) in merges.pairs
        ):
            ranks[pos] = merges.pairs.get_loc(pair)
            heapq.heappush(heap, ranks[pos] * length + pos)

    while heap:
        rank, pos = divmod(heapq.heappop(heap), length)
        if ranks[pos] != rank:
            continue
        removed_pos = next_pos[pos]
        tokens[pos], tokens[removed_pos], ranks[removed_pos] = (
            int(merges.made[rank]),
            None,
            no_merge_rank,
        )
        next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
        update_rank(pos)
        if pos:
            update_rank(prev_pos[pos])
    return [token for token in tokens if token is not None]
