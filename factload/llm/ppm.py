"""Byte-level prediction by partial matching (PPM), with escape method C and symbol exclusion.

Each symbol is predicted from the longest context seen in training. If the symbol never occurred in
that context, the model applies an escape probability and backs off to the next shorter context,
excluding symbols the longer one would have predicted (Cleary and Witten, 1984; Moffat, 1990).

The context trie is stored as one sorted array of n-grams per depth. Each n-gram is packed into an
integer, with the symbol in the lowest nine bits and the preceding bytes, nearest first, in the
higher bits. Dropping the highest field gives a node's parent, and symbols that share a context are
contiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from factload.llm.arrays import changes, lengths_to_offsets, concat_ranges
from factload.llm.blocks import TextBlock

SYMBOL_BITS = 9
MAX_ORDER = 5
END, _BEFORE_TEXT = 256, 257
_ALPHABET_SIZE = 257


def truncate_context(ngrams: np.ndarray, order: int) -> np.ndarray:
    """Truncate each n-gram's context to the nearest ``order`` bytes."""
    return ngrams & ((1 << SYMBOL_BITS * (order + 1)) - 1)


def extract_ngrams(block: TextBlock, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return an n-gram for each byte and end-of-text marker, and the n-gram count per text."""
    counts = block.lengths + 1
    offsets = lengths_to_offsets(counts + order)
    symbols = np.full(offsets[-1], _BEFORE_TEXT, np.int16)
    symbols[offsets[1:] - 1] = END
    is_byte = symbols != END
    is_byte[concat_ranges(offsets[:-1], np.full(len(block), order))] = False
    symbols[is_byte] = block.data
    ngrams = symbols[: len(symbols) - order].astype(np.int64)
    for position in range(1, order + 1):
        ngrams <<= SYMBOL_BITS
        ngrams |= symbols[position : len(ngrams) + position]
    return ngrams[symbols[order:] != _BEFORE_TEXT], counts


@dataclass(frozen=True)
class KeyCounts:
    """Sorted distinct keys, each with a positive count."""

    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def summed(cls, keys: np.ndarray, counts: np.ndarray) -> KeyCounts:
        """Sum ``counts`` by key, keeping only positive totals."""
        order = keys.argsort(kind="stable")
        starts = np.flatnonzero(changes(keys[order]))
        totals = np.add.reduceat(counts[order], starts)
        return cls(keys[order[starts]][totals > 0], totals[totals > 0])

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Look up the count for each of ``keys``, returning zero for missing keys."""
        if not len(self.keys):
            return np.zeros(len(keys), np.int64)
        indices = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return self.counts[indices] * (self.keys[indices] == keys)


def build_trie_levels(
    ngrams: np.ndarray, counts: np.ndarray, orders: range
) -> list[KeyCounts]:
    """Build the context trie levels for ``orders`` from the highest-order n-gram counts."""
    return [
        KeyCounts.summed(truncate_context(ngrams, order), counts) for order in orders
    ]


def compute_log10_probabilities(
    ngrams: np.ndarray, levels: list[KeyCounts]
) -> np.ndarray:
    """Return the log10 probability of each n-gram's symbol, given trie ``levels`` from order 0."""
    log_probs = np.zeros(len(ngrams))
    pending = np.arange(len(ngrams))
    n_excluded_symbols = excluded_count = np.zeros(len(ngrams), np.int64)
    for order in reversed(range(len(levels))):
        level, query_keys = levels[order], truncate_context(ngrams[pending], order)

        def sum_by_context(values: np.ndarray) -> np.ndarray:
            return KeyCounts.summed(level.keys >> SYMBOL_BITS, values).of(
                query_keys >> SYMBOL_BITS
            )

        count = level.of(query_keys)
        n_symbols = sum_by_context(np.ones_like(level.counts))
        # The escape count is the number of non-excluded symbols. With none, backoff has no penalty.
        escape_count = n_symbols - n_excluded_symbols
        total = sum_by_context(level.counts) - excluded_count + escape_count
        probs = np.where(count > 0, count, escape_count) / np.maximum(total, 1)
        log_probs[pending] += np.log10(np.where(escape_count > 0, probs, 1))
        escaped = count == 0
        if order:
            parent_counts = levels[order - 1].of(
                truncate_context(level.keys, order - 1)
            )
            excluded_count = sum_by_context(parent_counts)[escaped]
        pending = pending[escaped]
        n_excluded_symbols = n_symbols[escaped]
    log_probs[pending] -= np.log10(_ALPHABET_SIZE - n_excluded_symbols)
    return log_probs
