"""A word-level suffix array for one shard, with binary search.

Words are non-negative ids. `SEPARATOR` marks the end of a text or a word absent from all queries; it never matches.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

SEPARATOR = -1


class Matches(NamedTuple):
    """Query suffixes at ``starts`` whose first ``length`` words match the suffix array ranges ``low:high``."""

    length: int
    starts: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """An index of ``words``, which must end in a separator. ``suffixes`` holds start positions in suffix order."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.suffixes = _sort_suffixes(words)

    def search(self, query: np.ndarray, exhaustive_depth: int) -> Iterator[Matches]:
        """Yield matches for every suffix of ``query``, which must end in a separator, extending one word at a time.

        Beyond ``exhaustive_depth`` words, a suffix is pruned if all its occurrences continue those of the previous
        suffix. Its matches are then contained in longer ones, and pruning keeps long verbatim matches linear in time.
        """
        starts = np.flatnonzero(query != SEPARATOR)
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.suffixes))
        length = 0
        while len(starts):
            targets = query[starts + length]
            previous_counts = high - low
            low = self._first_at_least(targets, length, low, high)
            high = self._first_at_least(targets + 1, length, low, high)
            is_active = (low < high) & (targets != SEPARATOR)
            if length >= exhaustive_depth:
                is_active[1:] &= (np.diff(starts) > 1) | (
                    (high - low)[:-1] != previous_counts[1:]
                )
            starts = starts[is_active]
            low = low[is_active]
            high = high[is_active]
            length = length + 1
            yield Matches(length, starts, low, high)

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Binary search for the next word's lower bound in each range of suffixes sharing a ``depth``-word prefix."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            below_target = self.words[self.suffixes[middle] + depth] < targets[active]
            low[active[below_target]] = middle[below_target] + 1
            high[active[~below_target]] = middle[~below_target]
            active = active[low[active] < high[active]]
        return low


def _sort_suffixes(words: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only the groups still tied (Larsson and Sadakane, 2007).

    A suffix's rank is its group's first index. Separators get the lowest ranks, all unique, so they break every tie.
    """
    separators = np.flatnonzero(words == SEPARATOR)
    tied = np.flatnonzero(words != SEPARATOR)
    order = np.empty(len(words), np.int64)
    ranks = np.empty(len(words), np.int64)
    ranks[separators] = np.arange(len(separators))
    slots = np.arange(len(separators), len(words))
    keys = words[tied]
    prefix_length = 1
    while len(tied):
        key_order = np.argsort(keys)
        tied, keys = tied[key_order], keys[key_order]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        order[slots] = tied
        ranks[tied] = np.maximum.accumulate(slots * is_group_start)
        still_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied, slots = tied[still_tied], slots[still_tied]
        keys = ranks[tied] * len(words) + ranks[tied + prefix_length]
        prefix_length = prefix_length * 2
    return order[len(separators) :]
