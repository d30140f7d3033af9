"""Tests for the prediction by partial matching (PPM) language model and document scoring."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from factload.llm.blocks import TextBlock
from factload.llm.language_model import score_documents
from factload.llm.ppm import (
    SYMBOL_BITS,
    extract_ngrams,
    compute_log10_probabilities,
    build_trie_levels,
)
from tests.llm.brute_force import TrieModel, words
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

ROWS = [
    *((doc_id, generate_text(doc_id, 60).title()) for doc_id in range(40)),
    *EDGE_CASE_ROWS,
]


def test_probabilities_sum_to_one_in_every_context():
    ngrams, _ = extract_ngrams(
        TextBlock.of(pa.array(["abracadabra", "", "cadillac"])), 3
    )
    levels = build_trie_levels(ngrams, np.ones_like(ngrams), range(4))
    contexts, _ = extract_ngrams(TextBlock.of(pa.array(["abrac zab"])), 3)
    for context in contexts >> SYMBOL_BITS << SYMBOL_BITS:
        log_probs = compute_log10_probabilities(context + np.arange(257), levels)
        assert (10**log_probs).sum() == pytest.approx(1)


@pytest.mark.parametrize("order, broadcast", [(5, 10**6), (2, 50), (4, 0)])
def test_scores_match_reference_trie_model(spark, order, broadcast):
    train_texts = [text for doc_id, text in ROWS if doc_id is not None and doc_id % 5]
    model = TrieModel(train_texts, order)
    counts = Counter(token for text in train_texts for token in [*words(text), "end"])
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)

    def compute_expected_row(doc_id, text):
        frequencies = [counts[token] for token in [*words(text), "end"]]
        base_score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in frequencies
        )
        return (
            model.score(text),
            base_score,
            doc_id or 0,
            len(frequencies),
            sum(map(bool, frequencies)),
            counts.total(),
        )

    scored_df = score_documents(
        documents(ROWS), col("doc_id") % 5 != 0, order, broadcast
    ).fillna(0)
    actual_df = scored_df.select(
        "score", "base_score", "doc_id", "n_tokens", "n_known", "train_tokens"
    )
    expected = sorted(compute_expected_row(*row) for row in ROWS)
    assert sorted(map(tuple, actual_df.collect())) == [
        pytest.approx(row, rel=1e-9) for row in expected
    ]


def test_held_out_text_has_fewer_bits_per_byte_than_reversed_text(spark):
    rows = [
        (1, generate_text(1, 5000)),
        (2, generate_text(2, 200)),
        (3, generate_text(2, 200)[::-1]),
    ]
    scored = (
        score_documents(documents(rows), col("doc_id") == 1).orderBy("doc_id").collect()
    )
    assert scored[1].bits_per_byte < 3 < 6 < scored[2].bits_per_byte


def test_untrained_model_assigns_uniform_probabilities(spark):
    (row,) = score_documents(documents([(1, "abc")]), lit(False)).collect()
    assert (row.score, row.train_tokens) == (pytest.approx(-4 * math.log10(257)), 0)
    assert score_documents(documents()).isEmpty()
