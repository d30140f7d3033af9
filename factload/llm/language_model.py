"""Score documents by their likelihood under a language model trained on the corpus.

The model is a byte-level PPM trie, pretrained on the selected training documents. A smoothed word
unigram model is computed alongside it as a baseline.

The first pass counts every byte n-gram and word. The trie is partitioned by context suffix, and
each partition computes the log probabilities of its n-grams, including those unseen in training.
The second pass sums the log probabilities per document. The most frequent n-grams and words are
broadcast and the rest are joined, so the model can be any size and no hot key is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from factload.errors import SettingsError
from factload.llm.arrays import changes, lengths_to_offsets, runs
from factload.llm.blocks import TextBlock, split_text_batches
from factload.llm.documents import text_or_empty
from factload.llm.ppm import (
    MAX_ORDER,
    SYMBOL_BITS,
    KeyCounts,
    extract_ngrams,
    compute_log10_probabilities,
    build_trie_levels,
)
from factload.llm.tasks import Batches, checkpoint, map_batches
from factload.operators.joins import lookup

SMOOTHING = 0.1
# Context orders near the trie root. _CROWN has under 70,000 n-grams regardless of corpus size.
_CROWN, _TRUNK = range(2), range(2, 3)
_PARTS_PER_TASK = 8
_KEY_BATCH_SIZE = 1 << 21


def score_documents(
    documents: DataFrame,
    training_filter: Column | None = None,
    order: int = MAX_ORDER,
    max_broadcast_keys: int = 1 << 20,
) -> DataFrame:
    """Score each row with a model trained on the rows matching ``training_filter`` (default: all).

    ASCII letters are lowercased. Besides ``doc_id`` and ``trained_on``, each output row has:

    - ``score``: the log10 probability of its bytes plus an end symbol, given ``order`` bytes of
      context. ``bits_per_byte`` is the equivalent code length averaged over those ``n_symbols``.
    - ``base_score``: the log10 probability of its ``n_tokens`` (words plus an end token) under a
      unigram model fitted on ``train_tokens`` tokens. ``n_known`` counts those seen in training.

    Null or empty text is scored as just the end symbol, and long text is not truncated. Duplicate
    rows each count, a null ``training_filter`` value is false, and ids may be null. Other columns
    are ignored unless the filter references them. With no training rows, all bytes are equally
    likely. Empty input gives empty output. Words are identified by 62-bit hashes.
    ``max_broadcast_keys`` does not affect the result.
    """
    if not _TRUNK.start <= order <= MAX_ORDER:
        raise SettingsError(f"The order must be from {_TRUNK.start} to {MAX_ORDER}.")
    trained_on = (
        lit(True) if training_filter is None else coalesce(training_filter, lit(False))
    )
    texts = documents.select(
        col("doc_id").cast("long"),
        trained_on.alias("trained_on"),
        text_or_empty().alias("text"),
    )
    counts = checkpoint(_counted(texts, order))
    word_costs, train_tokens = _compute_word_costs(counts.where(col("key") < 0))
    costs = checkpoint(
        _compute_ngram_costs(counts.where(col("key") >= 0), order).unionByName(
            word_costs
        )
    )
    scores = _sum_costs_by_text(texts, costs, order, max_broadcast_keys)
    return scores.withColumns(
        {
            "bits_per_byte": -col("score") / np.log10(2) / col("n_symbols"),
            "train_tokens": lit(train_tokens).cast("long"),
        }
    )


def _extract_keys(texts: pa.Array, order: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return n-gram keys and token keys, each with per-text counts. Token keys are negative."""
    block = TextBlock.of(texts).lowered()
    words = block.words()
    tokens = ~(words.hashes >> 2).view(np.int64)
    terminated_tokens = np.insert(tokens, lengths_to_offsets(words.counts)[1:], -1)
    return [extract_ngrams(block, order), (terminated_tokens, words.counts + 1)]


def _counted(texts: DataFrame, order: int) -> DataFrame:
    """Count each ``key`` in the training texts (``seen``) and in all texts (``uses``)."""

    def iter_flagged_keys(batches: Batches) -> Iterator[np.ndarray]:
        buffer = []
        for batch in split_text_batches(batches):
            flags = batch["trained_on"].to_numpy(zero_copy_only=False)
            buffer += [
                keys << 1 | flags.repeat(sizes)
                for keys, sizes in _extract_keys(batch["text"], order)
            ]
            if sum(map(len, buffer)) >= _KEY_BATCH_SIZE:
                yield np.concatenate(buffer)
                buffer = []
        if buffer:
            yield np.concatenate(buffer)

    def count_partition(batches: Batches):
        key_counts = empty_counts = KeyCounts(
            np.empty(0, np.int64), np.empty(0, np.int64)
        )
        for keys in iter_flagged_keys(batches):
            keys.sort()
            starts, counts = runs(changes(keys))
            keys = np.append(key_counts.keys, keys[starts])
            counts = np.append(key_counts.counts, counts)
            key_counts = KeyCounts.summed(keys, counts)
            if len(key_counts.keys) >= _KEY_BATCH_SIZE:
                yield _merge_flagged_counts(key_counts)
                key_counts = empty_counts
        yield _merge_flagged_counts(key_counts)

    # Tasks already pre-aggregate their keys, so repartition first to skip map-side aggregation.
    partial_counts = map_batches(
        texts, count_partition, "key long, seen long, uses long"
    ).repartition("key")
    return partial_counts.groupBy("key").agg(
        F.sum("seen").alias("seen"), F.sum("uses").alias("uses")
    )


def _merge_flagged_counts(key_counts: KeyCounts) -> tuple[np.ndarray, ...]:
    starts = np.flatnonzero(changes(key_counts.keys >> 1))
    train_counts = np.add.reduceat(key_counts.counts * (key_counts.keys & 1), starts)
    return (
        key_counts.keys[starts] >> 1,
        train_counts,
        np.add.reduceat(key_counts.counts, starts),
    )


def _compute_word_costs(counts: DataFrame) -> tuple[DataFrame, int]:
    train_count = col("seen")
    train_tokens, vocab_size = counts.agg(
        coalesce(F.sum(train_count), lit(0)), count_if(train_count > 0)
    ).first()
    log_prob = log10(
        (train_count + SMOOTHING) / (train_tokens + SMOOTHING * (vocab_size + 1))
    )
    return counts.withColumn("price", log_prob), train_tokens


def _compute_ngram_costs(counts: DataFrame, order: int) -> DataFrame:
    """Compute n-gram log10 probabilities, partitioning the trie by the last three context bytes.

    Lower orders are needed only for PPM escapes. Order 2 (``_TRUNK``) is replicated to the
    partitions that can escape to it. Orders 0 and 1 (``_CROWN``) are sent to every partition.
    """

    def suffix(ngram: Column, n_symbols: int) -> Column:
        return ngram.bitwiseAND((1 << SYMBOL_BITS * n_symbols) - 1)

    def build_levels(table: pa.Table, orders: range) -> list[KeyCounts]:
        return build_trie_levels(
            table["key"].to_numpy(), table["seen"].to_numpy(), orders
        )

    def score_partition(ngrams: pa.Table, backoff_counts: pa.Table) -> pa.Table:
        ngrams = ngrams.select(["key", "seen", "uses"]).sort_by("key")
        trie = (
            root_levels
            + build_levels(backoff_counts, _TRUNK)
            + build_levels(ngrams, range(_TRUNK.stop, order + 1))
        )
        log_probs = compute_log10_probabilities(ngrams["key"].to_numpy(), trie)
        return ngrams.append_column("price", pa.array(log_probs))

    key = col("key")
    train_count = F.sum("seen").alias("seen")
    context = shiftright(key, SYMBOL_BITS)
    trigram_counts = checkpoint(
        counts.groupBy(suffix(key, _TRUNK.stop).alias("key")).agg(train_count)
    )
    bigram_counts = trigram_counts.groupBy(suffix(key, _CROWN.stop).alias("key")).agg(
        train_count
    )
    root_levels = build_levels(bigram_counts.toArrow(), _CROWN)

    n_partitions = _PARTS_PER_TASK * int(
        counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partitioned = counts.withColumn(
        "part", pmod(xxhash64(suffix(context, _TRUNK.stop)), n_partitions)
    )
    backoff_ngrams = partitioned.where((col("seen") == 0) | lit(order in _TRUNK))
    backoff_contexts = backoff_ngrams.select(
        "part", suffix(context, _TRUNK.start).alias("context")
    ).distinct()
    backoff_counts = lookup(
        backoff_contexts,
        trigram_counts.withColumn("context", context),
        "context",
        "inner",
    )
    cogrouped = partitioned.groupBy("part").cogroup(
        backoff_counts.toDF(*backoff_counts.columns).groupBy("part")
    )
    return cogrouped.applyInArrow(
        score_partition, "key long, seen long, uses long, price double"
    )


def _collect_most_frequent(costs: DataFrame, limit: int) -> tuple[np.ndarray, ...]:
    """Collect up to ``limit`` most frequent keys, with log probabilities and seen-in-training flags."""
    frequency_bucket = floor(4 * log2("uses"))
    remaining = limit
    cutoff = -1
    for bucket, n_keys in sorted(
        costs.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        if (remaining := remaining - n_keys) < 0:
            cutoff = bucket
            break
    most_frequent = (
        costs.where(frequency_bucket > cutoff)
        .select("key", "price", col("seen") > 0)
        .toArrow()
    )
    return tuple(column.to_numpy() for column in most_frequent.columns)


def _sum_costs_by_text(
    texts: DataFrame, costs: DataFrame, order: int, max_broadcast_keys: int
) -> DataFrame:
    broadcast_costs = texts.sparkSession.sparkContext.broadcast(
        _collect_most_frequent(costs, max_broadcast_keys)
    )

    def sum_broadcast_costs(batches: Batches):
        keys, log_probs, is_known = broadcast_costs.value
        # Missing keys get index -1, so append a sentinel that contributes nothing to the sums.
        index = pd.Index(keys)
        log_probs = np.append(log_probs, 0)
        is_known = np.append(is_known, False)
        for batch in split_text_batches(batches):
            (ngrams, n_symbols), (tokens, n_tokens) = _extract_keys(
                batch["text"], order
            )
            ngram_indices = index.get_indexer(ngrams)
            token_indices = index.get_indexer(tokens)
            yield (
                batch["doc_id"],
                batch["trained_on"],
                n_symbols,
                n_tokens,
                _sum_by_row(is_known[token_indices].astype(np.int64), n_tokens),
                _sum_by_row(log_probs[token_indices], n_tokens),
                _sum_by_row(log_probs[ngram_indices], n_symbols),
                _build_key_lists(ngrams, ngram_indices < 0, n_symbols),
                _build_key_lists(tokens, token_indices < 0, n_tokens),
            )

    schema = (
        "doc_id long, trained_on boolean, n_symbols long, n_tokens long, n_known long,"
        " base_score double, score double, rare_grams array<long>, rare_tokens array<long>"
    )
    with_row_ids = map_batches(texts, sum_broadcast_costs, schema).withColumn(
        "row", monotonically_increasing_id()
    )
    partial_scores = checkpoint(with_row_ids)
    broadcast_costs.destroy()
    rare_keys = partial_scores.select(
        "row", explode(concat("rare_grams", "rare_tokens")).alias("key")
    )
    is_token = col("key") < 0
    rare_aggs = {
        "n_known": count_if(is_token & (col("seen") > 0)),
        "base_score": F.sum(when(is_token, col("price"))),
        "score": F.sum(when(~is_token, col("price"))),
    }
    rare_scores = rare_keys.join(costs, "key").groupBy("row")
    rare_scores = rare_scores.agg(
        struct(*(expr.alias(name) for name, expr in rare_aggs.items())).alias("rest")
    )
    totals = {
        name: col(name) + coalesce(col("rest")[name], lit(0)) for name in rare_aggs
    }
    joined = partial_scores.join(rare_scores, "row", "left").withColumns(totals)
    return joined.drop("row", "rest", "rare_grams", "rare_tokens")


def _sum_by_row(values: np.ndarray, row_lengths: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, lengths_to_offsets(row_lengths)[:-1])


def _build_key_lists(
    keys: np.ndarray, mask: np.ndarray, row_lengths: np.ndarray
) -> pa.Array:
    indices = np.flatnonzero(mask)
    return pa.ListArray.from_arrays(
        np.searchsorted(indices, lengths_to_offsets(row_lengths)), keys[indices]
    )
