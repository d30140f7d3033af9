"""Compact fingerprints for estimating the similarity of two texts.

Implements one-permutation MinHash (Li, Owen and Zhang, 2012) with optimal densification
(Shrivastava, 2017), storing only the lowest bits of each hash (Li and König, 2010). Everything is
a column expression, so fingerprinting needs neither Python workers nor a shuffle.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import cache
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_intersect,
    array_join,
    array_position,
    array_remove,
    bit_count,
    coalesce,
    col,
    element_at,
    get,
    greatest,
    lit,
    lower,
    lpad,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from factload.errors import SettingsError
from factload.llm.documents import bind_once, array_literal

_WORD_BITS = 64


@dataclass(frozen=True)
class Fingerprinter:
    """MinHash with ``bins`` bins of ``bits`` bits each, over shingles of ``shingle_words`` words.

    Fingerprints are comparable only if they were computed with the same settings.
    """

    bins: int = 128
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self):
        if self.bins.bit_count() != 1 or self.bits not in (1, 2, 4, 8, 16):
            raise SettingsError(
                "Bins and bits must be powers of two, with at most 16 bits."
            )
        if self.bins * self.bits < _WORD_BITS or self.shingle_words < 1:
            raise SettingsError(
                "A fingerprint takes at least 64 bits and one word a shingle."
            )

    def fingerprint(self, text: Column) -> Column:
        """Compute the fingerprint of ``text``, packed into an array of 64-bit integers.

        Case and whitespace are normalized. A text shorter than the shingle size forms a single
        shingle. So does a null or empty text, which is similar only to other texts with no words.
        """
        min_hashes = bind_once(sort_array(self._shingle_hashes(text)), self._bin_minima)
        return bind_once(bind_once(min_hashes, self._densified), self._packed)

    def likeness(self, first: Column, second: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two shingle sets from their fingerprints.

        The estimate is corrected for random collisions caused by storing only a few bits per bin.
        """
        low_bit_mask = sum(1 << pos for pos in range(0, _WORD_BITS, self.bits))

        def count_mismatched_bins(left: Column, right: Column) -> Column:
            folded = difference = left.bitwiseXOR(right)
            for shift in range(1, self.bits):
                folded = folded.bitwiseOR(shiftrightunsigned(difference, shift))
            return bit_count(
                folded.bitwiseAND(low_bit_mask) if self.bits > 1 else folded
            )

        mismatch_counts = zip_with(first, second, count_mismatched_bins)
        mismatch_rate = (
            aggregate(mismatch_counts, lit(0), lambda acc, x: acc + x) / self.bins
        )
        similarity = 1 - mismatch_rate / (1 - 0.5**self.bits)
        return bind_once(
            similarity, lambda value: when(value < 0, 0.0).otherwise(value)
        )

    def _shingle_hashes(self, text: Column) -> Column:
        tokens = split(lower(coalesce(text.cast("string"), lit(""))), r"\s+")
        word_hashes = transform(array_remove(tokens, ""), lambda word: xxhash64(word))

        def hash_shingles(hashes: Column) -> Column:
            last_start = greatest(size(hashes) - self.shingle_words, lit(0))
            offsets = range(self.shingle_words)
            return transform(
                sequence(lit(0), last_start),
                lambda start: xxhash64(
                    *(get(hashes, start + offset) for offset in offsets)
                ),
            )

        return bind_once(word_hashes, hash_shingles)

    def _bin_of(self, value: Column) -> Column:
        return shiftrightunsigned(value, _WORD_BITS + 1 - self.bins.bit_length()).cast(
            "int"
        )

    def _bin_minima(self, sorted_hashes: Column) -> Column:
        """Keep each bin's first (minimum) hash. High bits set the bin, so bins are contiguous."""
        return F.filter(
            sorted_hashes,
            lambda value, i: ~self._bin_of(value).eqNullSafe(
                self._bin_of(get(sorted_hashes, i - 1))
            ),
        )

    def _densified(self, min_hashes: Column) -> Column:
        """Fill each empty bin from the first non-empty bin in its probe sequence.

        Each value is rehashed with its bin ID. Otherwise, bins filled from the same source bin
        would all collide together, and one in sixteen pairs of short texts would falsely match.
        """

        def fill_bins(nonempty_bins: Column) -> Column:
            def get_bin_value(probes: Column, bin_id: Column) -> Column:
                source_bin = when(
                    array_contains(nonempty_bins, bin_id), bin_id
                ).otherwise(array_intersect(probes, nonempty_bins)[0])
                position = array_position(nonempty_bins, source_bin).cast("int")
                return xxhash64(element_at(min_hashes, position), bin_id)

            return transform(
                array_literal(_build_probe_sequences(self.bins), "array<array<int>>"),
                get_bin_value,
            )

        return bind_once(
            transform(min_hashes, lambda min_hash: self._bin_of(min_hash)), fill_bins
        )

    def _packed(self, values: Column) -> Column:
        bins_per_word = _WORD_BITS // self.bits
        mask = (1 << self.bits) - 1
        return transform(
            sequence(lit(1), lit(self.bins), lit(bins_per_word)),
            lambda start: aggregate(
                F.slice(values, start, bins_per_word),
                lit(0).cast("long"),
                lambda acc, value: shiftleft(acc, self.bits).bitwiseOR(
                    value.bitwiseAND(mask)
                ),
            ),
        )


def add_fingerprints(
    documents: DataFrame, fingerprinter: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Add or replace a ``fingerprint`` column computed from each document's full text.

    Rows are processed independently, so duplicates, null IDs and empty input need no special case.
    """
    return documents.withColumn("fingerprint", fingerprinter.fingerprint(col("text")))


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    hex_words = transform(
        fingerprint, lambda word: lpad(F.hex(word), _WORD_BITS // 4, "0")
    )
    return lower(array_join(hex_words, ""))


@cache
def _build_probe_sequences(bins: int) -> list[list[int]]:
    """Build each bin's probe sequence by hashing (bin, attempt), deduplicated in visit order."""
    sequences = []
    for bin_id in range(bins):
        visited: dict[int, None] = {}
        for attempt in count():
            digest = hashlib.blake2b(
                b"%d:%d" % (bin_id, attempt), digest_size=4
            ).digest()
            visited[int.from_bytes(digest) % bins] = None
            if len(visited) == bins:
                break
        sequences.append(list(visited))
    return sequences
