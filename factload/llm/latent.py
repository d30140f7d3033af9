"""Latent semantic analysis of TF-IDF passage vectors using a distributed randomised SVD.

Words are hashed into a fixed number of terms, so the model size is independent of the corpus. With
passages as the rows of ``A``, each task computes its contribution to ``A.T @ A @ Omega`` for a
random matrix ``Omega``, and Spark sums the results. The right singular vectors of ``A`` are
recovered from that thin sketch by the Nystrom method (Halko, Martinsson and Tropp, 2011).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from factload.llm.arrays import (
    changes,
    lengths_to_offsets,
    get_row_indices,
    concat_ranges,
    runs,
)
from factload.llm.blocks import TextBlock, Words, split_text_batches
from factload.llm.tasks import Batches, map_batches

TERMS = 1 << 15
PASSAGE_WORDS = 32
# Term 0 pads short passages and has zero weight.
_RESERVED_TERM = 0
_WORD_BYTE_TABLE = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
_NUM_SUM_CHUNKS = 256


class Passages(NamedTuple):
    """The source text index, starting word offset and distinct terms of each passage."""

    text: np.ndarray
    first_word: np.ndarray
    terms: np.ndarray


@dataclass(frozen=True)
class LatentSpace:
    """Passage-level IDF weights for each term, and the singular vectors as orthonormal columns."""

    idf: np.ndarray
    basis: np.ndarray

    def weighted_basis(self) -> np.ndarray:
        """Return each term's IDF-weighted contribution to a passage's latent vector."""
        return self.idf[:, None] * self.basis


def extract_normalized_words(texts: pa.Array) -> Words:
    """Split ``texts`` into lowercase words without punctuation. Input must be valid UTF-8."""
    block = TextBlock.of(pc.utf8_lower(texts))
    data = block.data
    is_word_byte = block.classes(_WORD_BYTE_TABLE, bool).copy()
    # Unicode dashes, curly quotes and special spaces are three-byte sequences with this prefix.
    punctuation_starts = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))
    is_word_byte[punctuation_starts[:, None] + np.arange(3)] = False
    return block.words(is_word_byte)


def split_passages(words: Words, size: int, stride: int) -> Passages:
    """Cover each text with sliding windows of ``size`` words, starting every ``stride`` words."""
    passage_counts = np.where(
        words.counts > 0, 1 - (np.minimum(size - words.counts, 0) // stride), 0
    )
    text_indices = get_row_indices(passage_counts)
    first_word = concat_ranges(0, passage_counts) * stride
    # Pad each text so that its last passage does not extend into the next text.
    padded_starts = lengths_to_offsets(words.counts + size)
    padded = np.full(padded_starts[-1] + size, _RESERVED_TERM, np.uint16)
    padded[concat_ranges(padded_starts[:-1], words.counts)] = (
        words.hashes % (TERMS - 1) + 1
    )
    terms = np.lib.stride_tricks.sliding_window_view(padded, size)[
        padded_starts[text_indices] + first_word
    ]
    terms.sort(axis=1)
    # Deduplicate terms within each passage so that a repeated word cannot dominate it.
    terms[:, 1:] *= terms[:, 1:] != terms[:, :-1]
    return Passages(text_indices, first_word, terms)


def project_passages(terms: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Sum the term ``vectors`` of each passage."""
    total = np.zeros((len(terms), *vectors.shape[1:]), vectors.dtype)
    for column in terms.T:
        total += vectors.take(column, axis=0)
    return total


def compute_tfidf_norms(terms: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each passage's TF-IDF vector."""
    return np.sqrt(np.square(idf[terms]).sum(axis=1))


def fit_latent_space(
    corpora: list[DataFrame],
    rank: int = 64,
    oversampling: int = 8,
    power_iterations: int = 0,
    seed: int = 0,
) -> LatentSpace:
    """Fit the top ``rank`` right singular vectors on the passages of each corpus's ``text`` column.

    Corpora are weighted equally, so a large one does not dominate a small one. The input is
    scanned once for term counts, once for the sketch and once per power iteration.
    """
    term_counts = [
        _aggregate_arrays(texts, _count_terms, (TERMS,), np.int64) for texts in corpora
    ]
    corpus_sizes = [int(counts[_RESERVED_TERM]) for counts in term_counts]
    idf = np.log((2 + sum(corpus_sizes)) / (1 + sum(term_counts))).astype(np.float32)
    idf[_RESERVED_TERM] = 0
    sketch = np.random.default_rng(seed).standard_normal(
        (TERMS, rank + oversampling), np.float32
    )
    for _ in range(1 + power_iterations):
        probes = np.linalg.qr(sketch)[0]
        products = (_compute_gram_product(texts, idf, probes) for texts in corpora)
        sketch = sum(
            product / max(size, 1) for product, size in zip(products, corpus_sizes)
        )
    eigenvalues, eigenvectors = np.linalg.eigh((probes.T @ sketch).astype(np.float64))
    is_significant = eigenvalues > max(eigenvalues[-1], 0) * 1e-5
    factor = sketch @ (
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    ).astype(np.float32)
    return LatentSpace(
        idf, np.linalg.svd(factor, full_matrices=False)[0][:, :rank].copy()
    )


def _count_terms(terms: np.ndarray, total: np.ndarray) -> None:
    """Add each term's passage count to ``total``. The reserved term's slot counts all passages."""
    total[1:] += np.bincount(terms.ravel(), minlength=TERMS)[1:]
    total[_RESERVED_TERM] += len(terms)


def _compute_gram_product(
    texts: DataFrame, idf: np.ndarray, probes: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ A @ probes``, where each row of ``A`` is a passage's unit TF-IDF vector."""
    broadcast_probes = texts.sparkSession.sparkContext.broadcast(
        np.ascontiguousarray(idf[:, None] * probes)
    )

    def accumulate(terms: np.ndarray, total: np.ndarray) -> None:
        projections = (
            project_passages(terms, broadcast_probes.value)
            / np.square(compute_tfidf_norms(terms, idf))[:, None]
        )
        order = terms.ravel().argsort(kind="stable")[
            np.count_nonzero(terms == _RESERVED_TERM) :
        ]
        sorted_terms = terms.ravel()[order]
        passage_indices = order // terms.shape[1]
        run_starts, run_lengths = runs(changes(sorted_terms))
        # Batch terms with equal counts so that they can be summed as one dense array.
        for length in np.unique(run_lengths):
            starts = run_starts[run_lengths == length]
            total[sorted_terms[starts]] += projections[
                passage_indices[starts + np.arange(length)[:, None]]
            ].sum(0)

    try:
        return idf[:, None] * _aggregate_arrays(
            texts, accumulate, probes.shape, np.float32
        )
    finally:
        broadcast_probes.destroy()


def _aggregate_arrays(
    texts: DataFrame,
    accumulate: Callable[[np.ndarray, np.ndarray], None],
    shape: tuple,
    dtype: type,
) -> np.ndarray:
    """Build one array per partition with ``accumulate``, then shuffle and sum them by chunk."""

    def aggregate_partition(batches: Batches):
        total = np.zeros(shape, dtype)
        for batch in split_text_batches(batches):
            accumulate(
                split_passages(
                    extract_normalized_words(batch["text"]),
                    PASSAGE_WORDS,
                    PASSAGE_WORDS,
                ).terms,
                total,
            )
        chunks = total.reshape(_NUM_SUM_CHUNKS, -1)
        nonzero_chunk_ids = np.flatnonzero(chunks.any(axis=1))
        yield nonzero_chunk_ids, [
            chunks[chunk_id].tobytes() for chunk_id in nonzero_chunk_ids
        ]

    def sum_chunks(batches: Batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk_id, values in zip(*batch.to_pydict().values()):
                sums[chunk_id] = sums.get(chunk_id, 0) + np.frombuffer(values, dtype)
        yield list(sums), [values.tobytes() for values in sums.values()]

    schema = "piece long, values binary"
    partial_sums = map_batches(texts.select("text"), aggregate_partition, schema)
    result = np.zeros(shape, dtype)
    for chunk_id, values in map_batches(
        partial_sums.repartition("piece"), sum_chunks, schema
    ).collect():
        result.reshape(_NUM_SUM_CHUNKS, -1)[chunk_id] = np.frombuffer(values, dtype)
    return result
