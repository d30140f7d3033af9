"""Concatenate tokenized documents and split the stream into fixed-length training sequences.

The first pass tokenizes each partition and records each document's offset within it. Prefix sums
over the partition totals then give each document's global offset, and the second pass splits
documents at multiples of the sequence length. No tokens are shuffled to produce these segments.

Token ids are stored in binary columns as little-endian unsigned 32-bit integers, so a trainer can
memory-map them directly.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    repeat,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from factload.errors import SettingsError
from factload.llm.blocks import TextBlock, to_binary_array, split_text_batches
from factload.llm.documents import text_or_empty
from factload.llm.tasks import Batches, checkpoint, map_batches
from factload.llm.tokens import TOKEN_ID, read_vocabulary, shared_encoder

_ID_BYTES = TOKEN_ID.itemsize


def pack_documents(
    documents: DataFrame,
    length: int = 1024,
    end_id: int = 0,
    vocabulary_path: str | None = None,
) -> DataFrame:
    """Pack documents into sequences of ``length`` tokens, returning one row per document segment.

    The columns are ``doc_id``, ``start`` (the segment's token offset in the document), ``length``,
    ``ids``, ``doc_tokens``, ``sequence_id`` and ``offset`` (its token offset in the sequence).
    Every document ends with ``end_id``, and every sequence except the last is full. Documents are
    packed in input partition and row order.

    Null or empty text produces only the end token, and long text spans as many sequences as needed.
    Every row is packed, including duplicates and rows with a null id. Other columns are ignored.
    Empty input gives empty output.
    """
    if length < 1:
        raise SettingsError("A sequence must hold at least one token.")
    # Checkpoint so that the totals and segments use the same partitions even after a task retry.
    tokenized = checkpoint(
        _tokenized(documents, end_id, read_vocabulary(vocabulary_path))
    )
    with_offsets = tokenized.join(
        _compute_partition_offsets(tokenized), "part"
    ).withColumn("first", col("part_start") + col("place"))
    sequence_ids = expr(
        f"sequence(first div {length}, (first + doc_tokens - 1) div {length})"
    )
    sequence_start = col("sequence_id") * length
    doc_start = col("first")
    segment_start = greatest(doc_start, sequence_start)
    segment_length = (
        least(doc_start + col("doc_tokens"), sequence_start + length) - segment_start
    )
    token_ids = substring(
        "ids", (segment_start - doc_start) * _ID_BYTES + 1, segment_length * _ID_BYTES
    )
    return with_offsets.withColumn("sequence_id", explode(sequence_ids)).select(
        "doc_id",
        (segment_start - doc_start).alias("start"),
        segment_length.alias("length"),
        token_ids.alias("ids"),
        "doc_tokens",
        "sequence_id",
        (segment_start - sequence_start).alias("offset"),
    )


def assemble_sequences(
    segments: DataFrame, length: int = 1024, padding_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, ``n_tokens``, ``ids`` and ``boundaries``.

    ``boundaries`` maps sequence offsets to document segments, for building attention masks.
    Short sequences are padded to ``length`` unless their token count is a power of two.
    """
    boundary_fields = ["offset", "length", "doc_id", "start"]
    grouped = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct(*boundary_fields, "ids"))).alias("pieces"),
    )
    padding_length = when(bit_count("n_tokens") == 1, 0).otherwise(
        length - col("n_tokens")
    )
    padding = unhex(
        repeat(lit(np.array(padding_id, TOKEN_ID).tobytes().hex()), padding_length)
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return grouped.select(
        "sequence_id",
        "n_tokens",
        concat(token_ids, padding).alias("ids"),
        transform("pieces", lambda segment: segment.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _tokenized(documents: DataFrame, end_id: int, vocabulary: str) -> DataFrame:
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def tokenize(batches: Batches):
        encoder = shared_encoder(broadcast_vocab.value)
        partition_id = TaskContext.get().partitionId()
        batch_offset = 0
        for batch in split_text_batches(batches, 2 << 20):
            token_ids, offsets = encoder.encode(TextBlock.of(batch["text"]))
            token_ids = np.insert(token_ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            partition_ids = np.full(len(batch), partition_id)
            doc_offsets = batch_offset + offsets[:-1]
            yield batch["doc_id"], partition_ids, doc_offsets, np.diff(
                offsets
            ), to_binary_array(token_ids, offsets)
            batch_offset += len(token_ids)

    texts = documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    schema = "doc_id long, part long, place long, doc_tokens long, ids binary"
    return map_batches(texts, tokenize, schema)


def _compute_partition_offsets(tokenized: DataFrame) -> DataFrame:
    """Return each partition's global token offset, broadcast as it is only 16 bytes per partition."""
    totals = sorted(tokenized.groupBy("part").agg(F.sum("doc_tokens")).collect())
    offsets = list(accumulate((total for _, total in totals), initial=0))[:-1]
    columns = {
        "part": [partition_id for partition_id, _ in totals],
        "part_start": offsets,
    }
    table = pa.table(
        {name: pa.array(values, pa.int64()) for name, values in columns.items()}
    )
    return broadcast(tokenized.sparkSession.createDataFrame(table))
