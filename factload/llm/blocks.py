"""Store an Arrow batch's texts in a contiguous byte buffer for vectorized NumPy processing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from factload.llm.arrays import changes, lengths_to_offsets, concat_ranges, runs, mix64

# Sized so that a block's working arrays (eight bytes per input byte) fit in the CPU cache.
BLOCK_BYTES = 1 << 18

_NON_WHITESPACE_TABLE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


@dataclass(frozen=True)
class Words:
    """Byte offsets and hashes of the words in a block, and the word count of each text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``size``-word shingles and the shingle count of each text.

        A text shorter than ``size`` words yields one shingle of all its words, or none if it has
        no words.
        """
        counts = np.where(self.counts > 0, np.maximum(self.counts - size + 1, 1), 0)
        shingle_starts = concat_ranges(lengths_to_offsets(self.counts)[:-1], counts)
        word_counts = self.counts.repeat(counts)
        hashes = np.zeros(len(shingle_starts), np.uint64)
        for i in range(size):
            hashes *= _HASH_BASE
            hashes += self.hashes.take(shingle_starts + i, mode="clip") * (
                i < word_counts
            )
        return mix64(hashes), counts

    def grams(self, n: int) -> np.ndarray:
        """Return a rolling hash of each word n-gram, including those that cross text boundaries."""
        sums = np.cumsum(
            np.insert(self.hashes, 0, 0) * _get_powers(_HASH_BASE, len(self.hashes) + 1)
        )
        return mix64(
            (sums[n:] - sums[:-n]) * _get_powers(_HASH_BASE_INVERSE, len(sums))[:-n]
        )


@dataclass(frozen=True)
class TextBlock:
    """Concatenated texts, where text ``i`` is ``raw[offsets[i]:offsets[i + 1]]``."""

    raw: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> TextBlock:
        """Build a block from a string or binary column, treating nulls as empty strings."""
        values = [value or b"" for value in texts.cast(pa.large_binary()).to_pylist()]
        return cls(
            b"".join(values),
            lengths_to_offsets(np.fromiter(map(len, values), np.int64)),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def data(self) -> np.ndarray:
        """The raw bytes as a uint8 array."""
        return np.frombuffer(self.raw, np.uint8)

    @property
    def lengths(self) -> np.ndarray:
        """The number of bytes in each text."""
        return np.diff(self.offsets)

    def lowered(self) -> TextBlock:
        """Return a copy with ASCII letters lowercased."""
        return TextBlock(self.raw.lower(), self.offsets)

    def classes(self, lookup_table: bytes, dtype: type = np.uint8) -> np.ndarray:
        """Classify each byte using a 256-entry lookup table."""
        return np.frombuffer(self.raw.translate(lookup_table), dtype)

    def marked_runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return start and end offsets of each true run in ``mask``, split at text boundaries."""
        in_run = np.zeros(len(mask) + 1, bool)
        np.logical_and(mask[:-1], mask[1:], out=in_run[1:-1])
        in_run[self.offsets] = False
        return (
            np.flatnonzero(mask & ~in_run[:-1]),
            np.flatnonzero(mask & ~in_run[1:]) + 1,
        )

    def words(self, word_mask: np.ndarray | None = None) -> Words:
        """Tokenize into runs of bytes selected by ``word_mask`` (non-whitespace by default)."""
        word_mask = (
            self.classes(_NON_WHITESPACE_TABLE, bool)
            if word_mask is None
            else word_mask
        )
        starts, ends = self.marked_runs(word_mask)
        counts = np.diff(np.searchsorted(starts, self.offsets))
        return Words(starts, ends, self.hashes(starts, ends), counts)

    def hashes(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return a position-independent 64-bit hash of each byte range ``[start, end)``."""
        sums = self._prefix_sums
        return mix64(
            (sums[ends] - sums[starts])
            * _get_powers(_HASH_BASE_INVERSE, len(sums))[starts]
        )

    @cached_property
    def _prefix_sums(self) -> np.ndarray:
        sums = np.zeros(len(self.raw) + 1, np.uint64)
        np.add(self.data, np.uint64(1), out=sums[1:])
        sums *= _get_powers(_HASH_BASE, len(sums))
        return np.cumsum(sums, out=sums)


def split_batch_by_size(
    batch: pa.RecordBatch, sizes: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split ``batch`` by cumulative row ``sizes``.

    A slice may exceed ``limit``, but only by less than the size of its last row.
    """
    for start, length in zip(*runs(changes(lengths_to_offsets(sizes)[:-1] // limit))):
        yield batch.slice(start, length)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` at row boundaries into slices of about ``limit`` bytes of ``text``."""
    for batch in batches:
        yield from split_batch_by_size(
            batch, pc.binary_length(batch["text"]).fill_null(0).to_numpy(), limit
        )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array holding the raw bytes of each row."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _get_powers(base: int, count: int) -> np.ndarray:
    cached = _get_cached_powers(base)
    return (
        cached[:count]
        if count <= len(cached)
        else np.full(count, base, np.uint64).cumprod()
    )


@cache
def _get_cached_powers(base: int) -> np.ndarray:
    return np.full(4 * BLOCK_BYTES, base, np.uint64).cumprod()
