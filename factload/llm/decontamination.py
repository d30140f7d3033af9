"""Detect documents that contain a benchmark item, either verbatim or paraphrased.

Overlapping passages from each document are compared with the items by cosine similarity in a latent
semantic space. Each candidate is verified using the longest common subsequence (LCS) of words in
the surrounding region. The LCS is IDF-weighted, so stop words such as "the", "of" and "and" cannot
produce a match on their own. A looser paraphrase matches only if the item's answer appears nearby.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    lit,
    make_valid_utf8,
    max_by,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from factload.llm.arrays import lengths_to_offsets
from factload.llm.blocks import Words, split_text_batches
from factload.llm.documents import (
    ROW_KEY_TYPE,
    select_keyed_texts,
    row_key,
    make_unique_column_name,
    text_or_empty,
)
from factload.llm.latent import (
    PASSAGE_WORDS,
    TERMS,
    LatentSpace,
    split_passages,
    fit_latent_space,
    compute_tfidf_norms,
    extract_normalized_words,
    project_passages,
)
from factload.llm.tasks import Batches, checkpoint, map_batches

_MATCH_SCHEMA = f"key {ROW_KEY_TYPE}, item_id long, cosine double, lcs_share double, answer_found boolean"
_COSINE_BATCH_SIZE = 1 << 21
_HIT_BATCH_SIZE = 1 << 12


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for matching a document span to a benchmark item.

    ``min_cosine``: minimum latent cosine similarity for a candidate, relative to an exact copy.
    ``min_share``: minimum fraction of the item's total weight that the LCS must cover.
    ``min_share_with_answer``: minimum fraction when the answer is also present.
    ``answer_words``: number of trailing words used as the answer when an item has none.
    ``min_item_words``: minimum item length; shorter items match by chance and are skipped.
    """

    min_cosine: float = 0.4
    min_share: float = 0.65
    min_share_with_answer: float = 0.45
    answer_words: int = 4
    min_item_words: int = 6


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: MatchRules = MatchRules(),
    rank: int = 64,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the benchmark ``matches`` for each input row.

    ``benchmark`` has ``item_id`` and ``text`` columns and an optional ``answer``. Each match has
    ``item_id``, the latent ``cosine``, ``lcs_share`` and ``answer_found``. The latent space has
    ``rank`` dimensions; larger benchmarks need a higher rank. Items are broadcast in blocks of
    about ``block_bytes``, with one corpus scan per block.

    Null and empty texts are never flagged, and an empty benchmark flags nothing. Long texts are not
    truncated. Duplicate rows get the same result, duplicate items count once, and IDs may be null.
    Other columns are ignored. Empty input produces empty output.
    """
    matches = _find_matches(documents, benchmark, rules, rank, block_bytes)
    match = struct("item_id", "cosine", "lcs_share", "answer_found")
    best_matches = matches.groupBy("key", "item_id").agg(
        max_by(match, "lcs_share").alias("match")
    )
    matches_by_doc = best_matches.groupBy("key").agg(
        sort_array(collect_list("match")).alias("matches")
    )
    joined = select_keyed_texts(documents).join(matches_by_doc, "key", "left")
    return joined.select(
        "key.doc_id",
        col("matches").isNotNull().alias("contaminated"),
        coalesce("matches", array()).alias("matches"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: MatchRules = MatchRules(),
    rank: int = 64,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags and return the rest unchanged."""
    key_column = make_unique_column_name(documents, "contaminated")
    contaminated_keys = (
        _find_matches(documents, benchmark, rules, rank, block_bytes)
        .select("key")
        .distinct()
    )
    return documents.join(
        contaminated_keys.toDF(key_column), row_key() == col(key_column), "left_anti"
    )


def weighted_lcs(item: np.ndarray, weights: np.ndarray, region: np.ndarray) -> float:
    """Return the maximum total weight of a common subsequence of ``item`` and ``region``."""
    match_weights = (item[:, None] == region) * weights[:, None]
    match_weights = match_weights[match_weights.any(axis=1)][
        :, match_weights.any(axis=0)
    ]
    scores = np.zeros(match_weights.shape[1] + 1)
    for row_weights in match_weights:
        np.maximum.accumulate(
            np.maximum(scores[1:], scores[:-1] + row_weights), out=scores[1:]
        )
    return float(scores[-1])


class _BenchmarkIndex:
    """Search index over one block of benchmark items."""

    def __init__(self, items: pa.Table, space: LatentSpace, rules: MatchRules):
        self._rules = rules
        self._idf = space.idf
        self._basis = space.weighted_basis()
        items = items.filter(
            extract_normalized_words(items["text"]).counts >= rules.min_item_words
        )
        words = extract_normalized_words(items["text"])
        self._ids = items["item_id"].to_pylist()
        self._words = _split_hashes_by_text(words)
        self._answers = [
            (answer if len(answer) else item_words[-rules.answer_words :]).tobytes()
            for item_words, answer in zip(
                self._words,
                _split_hashes_by_text(extract_normalized_words(items["answer"])),
            )
        ]
        passages = split_passages(words, 2 * PASSAGE_WORDS, PASSAGE_WORDS)
        self._item_of = passages.text
        self._terms = passages.terms
        self._norms = compute_tfidf_norms(passages.terms, self._idf)
        # A passage containing a fraction of an item has a cosine of that fraction times the ratio
        # of their norms. The passage size caps that fraction, even for an exact copy.
        sizes = np.minimum(
            words.counts[passages.text] - passages.first_word, 2 * PASSAGE_WORDS
        )
        max_coverage = np.minimum(PASSAGE_WORDS / sizes, 1, dtype=np.float32)
        self._needed = rules.min_cosine * max_coverage * self._norms
        latent = project_passages(passages.terms, self._basis) / self._norms[:, None]
        # The projection is lossy, so rescale to make each item's cosine with itself equal 1.
        self._probes = latent / np.maximum(
            np.square(latent).sum(axis=1, keepdims=True), 1e-12
        )

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, int, float, float, bool]]:
        """Yield ``(row, item_id, cosine, lcs_share, answer_found)`` for each verified candidate."""
        words = extract_normalized_words(texts)
        rules = self._rules
        offsets = lengths_to_offsets(words.counts)
        for row, first_word, item_idx, cosine in self._candidates(words):
            item_words = self._words[item_idx]
            doc_words = words.hashes[offsets[row] : offsets[row + 1]]
            margin = len(item_words) + PASSAGE_WORDS // 2
            region = doc_words[
                max(first_word - margin, 0) : first_word + PASSAGE_WORDS + margin
            ]
            answer_found = self._answers[item_idx] in region.tobytes()
            threshold = rules.min_share_with_answer if answer_found else rules.min_share
            weights = self._idf[item_words % (TERMS - 1) + 1].astype(np.float64)
            weights /= weights.sum()
            # Unordered word overlap is a cheap upper bound on the LCS score.
            if weights @ (item_words[:, None] == region).any(axis=1) < threshold:
                continue
            if (
                lcs_share := round(weighted_lcs(item_words, weights, region), 6)
            ) >= threshold:
                yield row, self._ids[item_idx], round(
                    min(cosine, 1.0), 3
                ), lcs_share, answer_found

    def _candidates(self, words: Words) -> Iterator[tuple[int, int, int, float]]:
        passages = split_passages(words, PASSAGE_WORDS, PASSAGE_WORDS // 2)
        batch_size = _COSINE_BATCH_SIZE // max(len(self._norms), 2048) + 1
        for start in range(0, len(passages.terms), batch_size):
            terms = passages.terms[start : start + batch_size]
            norms = compute_tfidf_norms(terms, self._idf)[:, None]
            cosines = (project_passages(terms, self._basis) / norms) @ self._probes.T
            thresholds = self._needed / norms
            hits, probes = np.nonzero(cosines >= thresholds)
            # The exact cosine rejects most hits and is much cheaper to compute than the LCS.
            exact_cosines = self._products(terms, hits, probes) / (
                norms[hits, 0] * self._norms[probes]
            )
            is_confirmed = exact_cosines >= thresholds[hits, probes]
            hits = hits[is_confirmed]
            probes = probes[is_confirmed]
            positions = passages.text[start + hits], passages.first_word[start + hits]
            columns = *positions, self._item_of[probes], cosines[hits, probes]
            yield from zip(*(column.tolist() for column in columns))

    def _products(
        self, terms: np.ndarray, hits: np.ndarray, probes: np.ndarray
    ) -> np.ndarray:
        """Compute the TF-IDF dot product of each hit and its probe.

        Items generated from the same template all hit the same passages, so hits are processed in
        batches to limit memory use.
        """
        products = np.empty(len(hits), np.float32)
        for start in range(0, len(hits), _HIT_BATCH_SIZE):
            batch_slice = slice(start, start + _HIT_BATCH_SIZE)
            doc_terms = terms[hits[batch_slice]]
            item_terms = self._terms[probes[batch_slice]]
            common_terms = doc_terms * (
                doc_terms[:, :, None] == item_terms[:, None]
            ).any(axis=2)
            products[batch_slice] = np.square(
                compute_tfidf_norms(common_terms, self._idf)
            )
        return products


def _find_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: MatchRules,
    rank: int,
    block_bytes: int,
) -> DataFrame:
    texts = select_keyed_texts(documents).withColumn("text", make_valid_utf8("text"))
    has_answers = "answer" in map(str.lower, benchmark.columns)
    answer: Column = col("answer").cast("string") if has_answers else lit("")
    items = benchmark.select(
        col("item_id").cast("long"),
        make_valid_utf8(text_or_empty()).alias("text"),
        make_valid_utf8(answer).alias("answer"),
    )
    space = fit_latent_space([texts, items], rank)
    total_bytes = (
        items.agg(F.sum(octet_length(concat_ws("", "text", "answer")))).first()[0] or 0
    )
    num_blocks = total_bytes // block_bytes + 1
    block_id = pmod(xxhash64("item_id", "text"), num_blocks)
    item_blocks = (
        items.where(block_id == block).distinct().toArrow()
        for block in range(num_blocks)
    )
    match_dfs = [
        _search_index(texts, _BenchmarkIndex(block, space, rules))
        for block in item_blocks
    ]
    return reduce(DataFrame.union, match_dfs)


def _search_index(texts: DataFrame, index: _BenchmarkIndex) -> DataFrame:
    broadcast_index = texts.sparkSession.sparkContext.broadcast(index)

    def search_batches(batches: Batches):
        for batch in split_text_batches(batches):
            matches = sorted(
                broadcast_index.value.matches(batch["text"]),
                key=lambda match: match[3:1:-1],
            )
            if best_matches := {match[:2]: match for match in matches}:
                rows, *columns = zip(*best_matches.values())
                yield batch["key"].take(list(rows)), *columns

    try:
        return checkpoint(map_batches(texts, search_batches, _MATCH_SCHEMA))
    finally:
        broadcast_index.destroy()


def _split_hashes_by_text(words: Words) -> list[np.ndarray]:
    return np.split(words.hashes, lengths_to_offsets(words.counts)[1:])[:-1]
