"""Non-recursive suffix array construction by Lyndon prefix grouping (Baier, 2016).

Suffixes are first grouped by their initial prefix, which is the group's *context*. Phase one
processes the groups in descending order. Each member's previous-smaller pointer refers to the
nearest suffix on its left in a smaller group; that suffix's context is extended by the member's,
and it moves to a new group just above its old one. When a group is processed, its context is the
longest Lyndon prefix of its members. Phase two runs in ascending order and sorts each group by the
suffixes that follow the prefix, which are in smaller groups and therefore already ranked.

The initial prefix is a suffix's first few symbols, packed into one key. If a group is another group
shifted one position to the right, as happens throughout a repeated substring, its members have the
same order as that group's, so both phases skip it.

Many short texts are sorted as a batch: every step processes one group from each text, which keeps
the arrays long enough to benefit from NumPy vectorization.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from factload.llm.arrays import changes, get_row_indices, concat_ranges, runs


class _GroupVisit(NamedTuple):
    """Members of the groups processed in one step, as chains of consecutive equal contexts."""

    members: np.ndarray
    chain_lengths: np.ndarray
    chain_ends: np.ndarray


class _SuffixGroups:
    """Ordered groups of suffixes. A group's id is its first slot in the suffix array."""

    def __init__(self, keys: np.ndarray):
        total = len(keys)
        self.of = np.empty(total, np.intp)
        self.ending_at = np.empty(total, np.intp)
        self._size = np.empty(total, np.intp)
        # Member lists are written once, on group creation. Moved suffixes leave stale entries.
        self._roll = np.empty(2 * total, np.intp)
        self._roll_used = 0
        self._roll_start = np.empty(total, np.intp)
        self._roll_length = np.empty(total, np.intp)
        order = np.argsort(keys, kind="stable")
        starts, sizes = runs(changes(keys[order]))
        self._form(starts, order, starts, sizes)

    def members(self, groups: np.ndarray) -> np.ndarray:
        """Return the suffixes currently in ``groups``, from left to right."""
        lengths = self._roll_length[groups]
        candidates = self._roll[concat_ranges(self._roll_start[groups], lengths)]
        return candidates[self.of[candidates] == groups.repeat(lengths)]

    def promote(self, suffixes: np.ndarray, chain_lengths: np.ndarray) -> None:
        """Split ``suffixes`` into new groups at the top of their own, ordered by chain length."""
        keys = (self.of[suffixes] << 32) | chain_lengths
        order = keys.argsort(kind="stable")
        keys = keys[order]
        starts, sizes = runs(changes(keys))
        old_groups = keys[starts] >> 32
        first_splits, split_counts = runs(changes(old_groups))
        sources = old_groups[first_splits]
        num_moved = np.add.reduceat(sizes, first_splits)
        num_remaining = self._size[sources] - num_moved
        self._size[sources] = num_remaining
        self.ending_at[sources + np.maximum(num_remaining - 1, 0)] = sources
        new_groups = starts + (sources + num_remaining - starts[first_splits]).repeat(
            split_counts
        )
        self._form(new_groups, suffixes[order], starts, sizes)

    def _form(
        self,
        groups: np.ndarray,
        suffixes: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        self.of[suffixes] = groups.repeat(sizes)
        self.ending_at[groups + sizes - 1] = groups
        self._size[groups] = self._roll_length[groups] = sizes
        self._roll_start[groups] = self._roll_used + starts
        self._roll[self._roll_used : self._roll_used + len(suffixes)] = suffixes
        self._roll_used += len(suffixes)


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of the texts in ``data``, as positions in ``data``.

    Symbols must be bytes or other small non-negative integers.
    """
    # Insert a sentinel, smaller than any symbol, before each text and after the last.
    sentinels = offsets + np.arange(len(offsets))
    text_ids = get_row_indices(np.diff(sentinels, append=sentinels[-1] + 1))
    symbols = np.insert(data.astype(np.intp) + 1, offsets, 0)
    rank, is_shifted = _group_by_initial_symbols(text_ids, symbols)
    is_shifted[sentinels] = False
    to_sort = np.flatnonzero(~is_shifted)
    groups = _SuffixGroups(rank[to_sort])
    first_slots = groups.of.copy()
    visits = _group_by_lyndon_prefix(groups, np.searchsorted(to_sort, sentinels))
    # Neither phase ranks the sentinels, each of which is the only member of its group.
    rank_in_group = np.maximum(_rank_within_groups(groups.of, visits) - first_slots, 0)
    rank += rank_in_group.repeat(np.diff(to_sort, append=len(rank)))
    suffixes = np.flatnonzero(symbols)
    shift = text_ids[suffixes] + 1
    suffix_arrays = np.empty(len(data), np.intp)
    suffix_arrays[rank[suffixes] - shift] = suffixes - shift
    return suffix_arrays


def _group_by_initial_symbols(
    text_ids: np.ndarray, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's group id, and whether its group is another shifted right by one."""
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    prefix_length = (63 - int(text_ids[-1]).bit_length()) // symbol_bits
    keys = text_ids.copy()
    for offset in range(min(prefix_length, len(keys))):
        keys <<= symbol_bits
        keys[: len(keys) - offset] |= symbols[offset:]
    order = keys.argsort()
    is_group_start = changes(keys[order])
    starts, sizes = runs(is_group_start)
    sorted_group_indices = get_row_indices(sizes)
    group_indices = np.empty(len(keys), np.intp)
    group_indices[order] = sorted_group_indices
    left_groups = group_indices[order - 1]
    is_shifted = sizes[left_groups[starts]] == sizes
    is_shifted[sorted_group_indices[changes(left_groups) & ~is_group_start]] = False
    return starts[group_indices], is_shifted[group_indices]


def _group_by_lyndon_prefix(
    groups: _SuffixGroups, sentinels: np.ndarray
) -> list[_GroupVisit]:
    # Unprocessed suffixes form a doubly linked list, and their contexts partition the text.
    positions = np.arange(len(groups.of))
    prev_pos, next_pos = positions - 1, positions + 1
    lower_bounds = sentinels[:-1]
    slots = sentinels[1:] - 1
    visits = []
    while (is_active := slots > lower_bounds).any():
        lower_bounds = lower_bounds[is_active]
        current_groups = groups.ending_at[slots[is_active]]
        members = groups.members(current_groups)
        predecessors = prev_pos[members]
        is_chain_head = np.ones(len(members), bool)
        np.not_equal(predecessors[1:], members[:-1], out=is_chain_head[1:])
        heads, lengths = runs(is_chain_head)
        prev_smaller = predecessors[heads]
        ends = next_pos[members[heads + lengths - 1]]
        next_pos[prev_smaller], prev_pos[ends] = ends, prev_smaller
        groups.promote(prev_smaller, lengths)
        visits.append(_GroupVisit(members, lengths, ends))
        slots = current_groups - 1
    return visits


def _rank_within_groups(group_ids: np.ndarray, visits: list[_GroupVisit]) -> np.ndarray:
    """Rank group members by ascending prefix repeat count, then by the suffix after the repeats."""
    rank = np.zeros(len(group_ids), np.intp)
    for members, lengths, ends in reversed(visits):
        groups = group_ids[members]
        indices = np.arange(len(members))
        repeats = (lengths.cumsum() - 1).repeat(lengths) - indices
        order = (((groups + repeats) << 32) | rank[ends].repeat(lengths)).argsort()
        starts, sizes = runs(changes(groups))
        rank[members[order]] = groups + indices - starts.repeat(sizes)
    return rank
