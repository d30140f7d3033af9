"""Exact substring deduplication: remove long substrings that occur more than once in the corpus.

A window is a substring of ``length`` bytes. A corpus-wide suffix array would make identical windows
adjacent, but would not fit on one machine. Instead, windows are bucketed by their minimizer, the
minimum hash of the n-grams they contain. Identical windows always share a bucket. Consecutive
windows usually do too, so they are grouped and shuffled as one *segment* of text.

1. Shuffle only the segment hashes. A segment that is alone in its bucket and has no internal repeat
   cannot contain a duplicate, which prunes most of the text.
2. Count the copies of each segment and fetch the bytes of one copy.
3. Build a suffix array per bucket and compare adjacent windows byte by byte.
4. Re-bucket skewed buckets using longer n-grams. These have too many distinct segments, e.g. at the
   boundary of a passage quoted by thousands of documents. At the last level the n-gram is the
   whole window.

Word-level windows go through the same steps in the same passes, with words in place of bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    get,
    inline,
    lit,
    sort_array,
    struct,
    substring,
    when,
    zip_with,
)

from factload.errors import SettingsError
from factload.llm.arrays import (
    changes,
    lengths_to_offsets,
    get_row_indices,
    concat_ranges,
    runs,
)
from factload.llm.blocks import TextBlock, split_batch_by_size, split_text_batches
from factload.llm.documents import bind_once, select_keyed_texts
from factload.llm.suffix_array import build_suffix_arrays
from factload.llm.tasks import (
    Batches,
    checkpoint,
    checkpoint_and_count,
    checkpoint_result,
    map_batches,
)
from factload.operators.joins import lookup

_SORT_BATCH_SIZE = 1 << 19
_COMPARE_BATCH_SIZE = 1 << 11
_MAX_LEVEL = 2


class _ByteSequences:
    """A view of a block's texts as byte sequences."""

    def __init__(self, block: TextBlock):
        self._block = block
        self.values = block.data
        self.offsets = block.offsets

    def grams(self, size: int) -> np.ndarray:
        """Hash the n-gram of ``size`` values starting at each position."""
        return self._block.hashes(slice(0, -size), slice(size, None))

    def symbols(self) -> np.ndarray:
        """Return the values encoded as small integers."""
        return self.values

    def extents(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert start and end positions in ``values`` to byte offsets in the block."""
        return starts, ends


class _WordSequences:
    """Like ``_ByteSequences``, but with word hashes as values."""

    def __init__(self, block: TextBlock):
        self._words = block.words()
        self.values, self.offsets = self._words.hashes, lengths_to_offsets(
            self._words.counts
        )

    def grams(self, size: int) -> np.ndarray:
        return self._words.grams(size)

    def symbols(self) -> np.ndarray:
        return pa.array(self.values).dictionary_encode().indices.to_numpy()

    def extents(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self._words.starts[starts], self._words.ends[ends - 1]


_BYTES, _WORDS = range(2)
_SEQUENCE_CLASS_BY_UNIT = {_BYTES: _ByteSequences, _WORDS: _WordSequences}
_SPAN_COLUMN_BY_UNIT = {_BYTES: "removed", _WORDS: "passages"}


def remove_repeats(
    documents: DataFrame,
    length: int = 400,
    max_bucket_segments: int = 32,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, even if they overlap or are in the same document; a match never
    crosses a document boundary. Each input row yields ``doc_id``, ``n_bytes``, the maximal
    ``removed`` spans as byte offsets (``start`` and exclusive ``end``), and the ``kept`` bytes.
    ``kept`` is binary because a span may start or end inside a multi-byte character.
    ``max_bucket_segments`` limits the size of each suffix array and does not affect the result.

    A passage of many short words can have fewer than ``length`` bytes. If ``passage_words`` is set,
    a final ``passages`` column lists repeated sequences of that many words, removed or not, as
    maximal spans of word offsets. Words are split on any run of ASCII whitespace and compared by
    64-bit hash. The other output columns are unaffected.

    Nothing is removed from null, empty or short texts; long texts are searched in full. Duplicate
    rows count as repeats, and IDs may be null. Other columns are ignored. Empty input returns an
    empty result.
    """
    lengths = {_BYTES: length} | (
        {} if passage_words is None else {_WORDS: passage_words}
    )
    if min(lengths.values()) < 1 or max_bucket_segments < 1:
        raise SettingsError(
            "The length of a repeat and the size of a bucket must be positive."
        )
    texts = select_keyed_texts(documents).withColumn("text", col("text").cast("binary"))
    full_texts = texts.withColumns({"copies": lit(1), "unit": lit(None).cast("int")})
    spans = _find_repeated_spans(full_texts, lengths, 0, max_bucket_segments)
    span = struct("start", "end")
    span_cols = [_SPAN_COLUMN_BY_UNIT[unit] for unit in lengths]
    span_aggs = (
        sort_array(collect_set(when(col("unit") == unit, span))) for unit in lengths
    )
    spans_by_key = spans.groupBy("key").agg(
        *(expr.alias(name) for expr, name in zip(span_aggs, span_cols))
    )
    merged = spans_by_key.withColumns(
        {name: _merge_spans(col(name)) for name in span_cols}
    )
    joined = texts.join(merged, "key", "left")
    return joined.withColumns(
        {name: coalesce(name, array()) for name in span_cols}
    ).select(
        "key.doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        "removed",
        bind_once(col("text"), lambda text: _remove_spans(text, col("removed"))).alias(
            "kept"
        ),
        *span_cols[1:],
    )


def _find_repeated_spans(
    texts: DataFrame, lengths: dict[int, int], level: int, max_segments: int
) -> DataFrame:
    """Return ``key``, ``unit``, ``start`` and ``end`` for each run of repeated windows.

    No window belongs to more than one run.
    """
    candidates = checkpoint_result(
        texts.sparkSession, lambda: _find_candidate_segments(texts, lengths, level)
    )
    needs_split = (col("bucket_segments") > max_segments) & lit(level < _MAX_LEVEL)
    segments, n_to_split = checkpoint_and_count(
        _fetch_segment_bytes(candidates, texts), needs_split
    )
    spans = checkpoint(_search_buckets(segments.where(~needs_split), lengths))
    if n_to_split:
        to_split = segments.where(needs_split).selectExpr(
            "digest AS key", "text", "copies", "unit"
        )
        spans = spans.union(
            _find_repeated_spans(to_split, lengths, level + 1, max_segments).drop(
                "unit"
            )
        )
    text_offsets = [
        (col("place") + col(bound)).alias(bound) for bound in ("start", "end")
    ]
    return candidates.join(spans, "digest").select("key", "unit", *text_offsets)


def _find_candidate_segments(
    texts: DataFrame, lengths: dict[int, int], level: int
) -> DataFrame:
    """Return the segments that share a bucket or may contain an internal repeat."""
    segments = checkpoint(_build_segments(texts, lengths, level))
    candidate_buckets = (
        segments.groupBy("bucket")
        .agg(F.sum(col("copies") + col("periodic").cast("int")).alias("chances"))
        .where(col("chances") > 1)
    )
    return lookup(segments, candidate_buckets, "bucket", "left_semi")


def _build_segments(texts: DataFrame, lengths: dict[int, int], level: int) -> DataFrame:
    """Return each segment's position, bucket and 128-bit digest, without its bytes.

    ``at`` and ``size`` are in bytes, while ``place`` is an offset in the segment's ``unit``. A text
    with a null unit is segmented once for each unit in ``lengths``.
    """

    def segment_batch(batch: pa.RecordBatch, block: TextBlock, unit: int, length: int):
        sequences = _SEQUENCE_CLASS_BY_UNIT[unit](block)
        row_mask = (
            pc.equal(batch["unit"], unit).fill_null(True).to_numpy(zero_copy_only=False)
        )
        if not (row_mask & (np.diff(sequences.offsets) >= length)).any():
            return
        ngram_size = (-(-length // 3), length - length // 16, length)[level]
        rows, starts, sizes, buckets = _split_by_minimizer(
            sequences, row_mask, length, ngram_size
        )
        byte_starts, byte_ends = sequences.extents(starts, starts + sizes)
        raw = sequences.values.tobytes()
        itemsize = sequences.values.itemsize
        bounds = zip(
            (starts * itemsize).tolist(), ((starts + sizes) * itemsize).tolist()
        )
        segments = [raw[start:end] for start, end in bounds]
        window_bytes = length * itemsize
        yield (
            batch["key"].take(rows),
            batch["copies"].take(rows),
            np.full(len(rows), unit),
            starts - sequences.offsets[rows],
            byte_starts - block.offsets[rows],
            byte_ends - byte_starts,
            buckets.view(np.int64),
            list(map(xxhash.xxh3_128_digest, segments)),
            # If two windows in a segment match, the bytes shared by all its windows occur twice.
            [
                seg[-window_bytes:window_bytes] in seg[len(seg) - window_bytes + 1 :]
                for seg in segments
            ],
        )

    def segment_batches(batches: Batches):
        for batch in split_text_batches(batches):
            block = TextBlock.of(batch["text"])
            for unit, length in lengths.items():
                yield from segment_batch(batch, block, unit, length)

    key_type = texts.schema["key"].dataType.simpleString()
    position_fields = "unit int, place int, at int, size int"
    fields = (
        f"copies long, {position_fields}, bucket long, digest binary, periodic boolean"
    )
    return map_batches(texts, segment_batches, f"key {key_type}, {fields}")


def _split_by_minimizer(
    sequences: _ByteSequences | _WordSequences,
    row_mask: np.ndarray,
    length: int,
    ngram_size: int,
) -> tuple[np.ndarray, ...]:
    """Return the row index, start, size and hash of each run of windows sharing a minimizer."""
    ngrams_per_window = length - ngram_size + 1
    covered = 1
    min_hashes = sequences.grams(ngram_size)
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    row_starts = sequences.offsets[:-1]
    stops = np.where(
        row_mask, np.maximum(sequences.offsets[1:] - length + 1, row_starts), row_starts
    )
    bounds = np.unique(
        np.concatenate([np.flatnonzero(changes(min_hashes)), row_starts, stops])
    )
    rows = np.searchsorted(row_starts, bounds[:-1], side="right") - 1
    n_windows = np.where(bounds[:-1] < stops[rows], np.diff(bounds), 0)
    # Periodic text keeps the same minimizer indefinitely, so split long runs.
    n_segments = -(-n_windows // ngrams_per_window)
    run_ids = get_row_indices(n_segments)
    starts = bounds[run_ids] + concat_ranges(0, n_segments) * ngrams_per_window
    sizes = np.minimum(bounds[run_ids + 1] - starts, ngrams_per_window) + length - 1
    return rows[run_ids], starts, sizes, min_hashes[starts]


def _fetch_segment_bytes(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one row per distinct segment, with its bytes, copy count and bucket size."""
    distinct_segments = candidates.groupBy("bucket", "unit", "digest").agg(
        F.sum("copies").alias("copies"),
        F.min(struct("key", "at", "size")).alias("first"),
    )
    bucket_sizes = distinct_segments.groupBy("bucket").agg(
        count("*").alias("bucket_segments")
    )
    request = struct(
        "bucket",
        "bucket_segments",
        "unit",
        "digest",
        "copies",
        "first.at",
        "first.size",
    )
    grouped = lookup(distinct_segments, bucket_sizes, "bucket").groupBy("first.key")
    requests = grouped.agg(collect_list(request).alias("requests"))
    joined = (
        texts.select("key", "text")
        .join(requests, "key")
        .select("text", inline("requests"))
    )
    segment_bytes = substring("text", col("at") + 1, col("size"))
    return joined.withColumn("text", segment_bytes).drop("at", "size")


def _search_buckets(segments: DataFrame, lengths: dict[int, int]) -> DataFrame:
    """Return ``digest``, ``start`` and ``end`` for each run of repeated windows in a segment."""

    def search_batches(batches: Batches):
        for batch in batches:
            for unit, length in lengths.items():
                unit_batch = batch.filter(pc.equal(batch["unit"], unit))
                for chunk in split_batch_by_size(
                    unit_batch, unit_batch["size"].to_numpy(), _SORT_BATCH_SIZE
                ):
                    yield _find_repeated_runs(chunk["segments"], unit, length)

    buckets = segments.groupBy("bucket", "unit").agg(
        F.sum(F.length("text")).alias("size"),
        collect_list(struct("digest", "copies", "text")).alias("segments"),
    )
    # Buckets are suffix-sorted in batches, which is most efficient when their sizes are similar.
    sorted_buckets = buckets.sortWithinPartitions("unit", "size")
    return map_batches(
        sorted_buckets, search_batches, "digest binary, start int, end int"
    )


def _find_repeated_runs(buckets: pa.ListArray, unit: int, length: int) -> tuple:
    segments = buckets.flatten()
    sequences = _SEQUENCE_CLASS_BY_UNIT[unit](TextBlock.of(segments.field("text")))
    symbols = sequences.symbols()
    bucket_offsets = buckets.offsets.to_numpy()
    suffixes = build_suffix_arrays(
        symbols, sequences.offsets[bucket_offsets - bucket_offsets[0]]
    )
    segment_ids = get_row_indices(np.diff(sequences.offsets))
    window_starts = suffixes[
        suffixes + length <= sequences.offsets[1:][segment_ids[suffixes]]
    ]
    group_ids = np.cumsum(_differs_from_previous(symbols, window_starts, length)) - 1
    occurrences = np.bincount(
        group_ids, segments.field("copies").to_numpy()[segment_ids[window_starts]]
    )
    is_repeated = np.zeros(len(symbols), bool)
    is_repeated[window_starts] = occurrences[group_ids] > 1
    starts, counts = runs(changes(is_repeated) | changes(segment_ids))
    starts, counts = starts[is_repeated[starts]], counts[is_repeated[starts]]
    rows = segment_ids[starts]
    local_starts = starts - sequences.offsets[rows]
    return (
        segments.field("digest").take(rows),
        local_starts,
        local_starts + counts + length - 1,
    )


def _differs_from_previous(
    symbols: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    windows = np.lib.stride_tricks.sliding_window_view(symbols, length)
    differs = np.ones(len(starts), bool)
    for offset in range(1, len(starts), _COMPARE_BATCH_SIZE):
        batch = windows[starts[offset - 1 : offset + _COMPARE_BATCH_SIZE]]
        differs[offset : offset + _COMPARE_BATCH_SIZE] = (batch[1:] != batch[:-1]).any(
            axis=1
        )
    return differs


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. The input must be sorted and have no nested spans."""
    first_spans = F.filter(
        spans, lambda span, i: (i == 0) | (get(spans, i - 1)["end"] < span["start"])
    )
    last_spans = F.filter(
        spans,
        lambda span, i: coalesce(get(spans, i + 1)["start"] > span["end"], lit(True)),
    )
    return zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last["end"])
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], F.length(text))
    parts = zip_with(
        starts, ends, lambda start, end: substring(text, start + 1, end - start)
    )
    return array_join(parts.cast("array<string>"), "").cast("binary")
