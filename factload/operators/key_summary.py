"""A Bloom filter of a target's keys, used to identify new keys without scanning the target.

This is a split-block Bloom filter (Putze, Sanders and Singler, 2007) stored as a table with one
row per block. Each key hashes to one block and sets one bit in each of its eight words. The table
is built by an aggregation and probed by a join, so it never has to fit on one machine.

Throughout this module, ``key_schema`` holds the key columns with their types in the target.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from factload.functions.comparisons import all_of, null_as_false
from factload.functions.keys import is_complete_key
from factload.functions.names import column, columns
from factload.operators.joins import lookup

_WORD_COLUMNS = [f"word_{index}" for index in range(8)]

# 32 keys per 512-bit block gives a false positive rate of about 0.1%.
_KEYS_PER_BLOCK = 32


def build_bloom_filter(
    df: DataFrame, key_schema: StructType, capacity: int | None = None
) -> DataFrame:
    """Build a Bloom filter of the fully non-null keys in ``df``, using about two bytes per key.

    The filter is sized for ``capacity`` keys, which defaults to the row count. Leave headroom if it
    will be extended: at twice its capacity, the false positive rate is about 3%.
    """
    block_count = math.ceil(
        (df.count() if capacity is None else capacity) / _KEYS_PER_BLOCK
    )
    return _merge_blocks(_compute_key_bits(df, key_schema, max(block_count, 1)))


def extend_bloom_filter(
    bloom_filter: DataFrame, df: DataFrame, key_schema: StructType
) -> DataFrame:
    """Return ``bloom_filter`` with the keys in ``df`` added. Required after loading those rows."""
    block_count = _get_block_count(bloom_filter)
    if block_count is None:
        return build_bloom_filter(df, key_schema)
    return _merge_blocks(
        bloom_filter.unionByName(_compute_key_bits(df, key_schema, block_count))
    )


def get_bloom_filter_capacity(bloom_filter: DataFrame) -> int:
    """Return the number of keys that ``bloom_filter`` was sized for."""
    return (_get_block_count(bloom_filter) or 0) * _KEYS_PER_BLOCK


def probe_bloom_filter(
    batch: DataFrame, bloom_filter: DataFrame, key_schema: StructType
) -> DataFrame:
    """Add a ``maybe_known`` column that is false only if the key is definitely not in the filter."""
    blocks = bloom_filter.select(
        col("block").alias("_block"), struct(*_WORD_COLUMNS).alias("_words")
    )
    batch_with_block = batch.withColumn(
        "_block", _block(key_schema, _get_block_count(bloom_filter) or 1)
    )
    words = col("_words")
    all_bits_set = all_of(
        words[word].bitwiseAND(mask) != 0
        for word, mask in _get_word_masks(key_schema).items()
    )
    maybe_known = is_complete_key(key_schema.names) & null_as_false(all_bits_set)
    joined_df = lookup(batch_with_block, blocks, "_block")
    return joined_df.select(*columns(batch.columns), maybe_known.alias("maybe_known"))


def _hash_key(key_schema: StructType, salt: str) -> Column:
    """Hash the key after casting to the target's types, so input types do not affect the hash."""
    return xxhash64(
        lit(salt), *[column(field.name).cast(field.dataType) for field in key_schema]
    )


def _block(key_schema: StructType, block_count: int) -> Column:
    return pmod(_hash_key(key_schema, "block"), lit(block_count))


def _get_word_masks(key_schema: StructType) -> dict[str, Column]:
    """Return a single-bit mask per word, each derived from six bits of the key's hash."""
    key_hash = _hash_key(key_schema, "bits")
    one = lit(1).cast("bigint")
    positions = (
        shiftright(key_hash, 6 * index).bitwiseAND(63)
        for index in range(len(_WORD_COLUMNS))
    )
    return {
        word: call_function("shiftleft", one, position.cast("int"))
        for word, position in zip(_WORD_COLUMNS, positions)
    }


def _compute_key_bits(
    df: DataFrame, key_schema: StructType, block_count: int
) -> DataFrame:
    return df.where(is_complete_key(key_schema.names)).select(
        lit(block_count).cast("bigint").alias("block_count"),
        _block(key_schema, block_count).alias("block"),
        *[mask.alias(word) for word, mask in _get_word_masks(key_schema).items()],
    )


def _merge_blocks(blocks: DataFrame) -> DataFrame:
    return blocks.groupBy("block_count", "block").agg(
        *[bit_or(w).alias(w) for w in _WORD_COLUMNS]
    )


def _get_block_count(bloom_filter: DataFrame) -> int | None:
    row = bloom_filter.select("block_count").first()
    return row.block_count if row else None
