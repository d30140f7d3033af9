"""Tests for the attention-based document quality classifier."""

import numpy as np
import pyarrow as pa
import pytest

from factload.llm.attention import Bags, GatedAttention
from factload.llm.blocks import TextBlock
from factload.llm.passage_features import extract_passage_features
from factload.llm.quality import fit_quality_classifier
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows_equal, make_df


def generate_text_with_spam(seed):
    """Generate clean text with uppercase spam in roughly the last 10% of its words."""
    return f"{generate_text(seed, 430)} {generate_text(seed + 5000, 50).upper().replace(' ', '!!! ')}"


ROWS = [
    (seed, generate_text(seed, 480) if seed % 2 else generate_text_with_spam(seed))
    for seed in range(160)
]
LABELS = [(seed, seed % 2) for seed in range(100)] + [
    (1, 1),
    (101, None),
    (None, 0),
    (103, 7),
]


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_quality_classifier(
        documents(ROWS), make_df("doc_id long, quality int", LABELS)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    bags = Bags(rng.random((9, 5)), np.array([1, 3, 5]))
    labels = np.array([1, 0, 1])
    initial_weights = GatedAttention.untrained(5, 4, rng).weights
    weights = {
        name: rng.normal(size=values.shape) for name, values in initial_weights.items()
    }

    def compute_loss(name, step):
        scores = (
            GatedAttention({**weights, name: weights[name] + step}).forward(bags).scores
        )
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in GatedAttention(weights).gradients(bags, labels).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        loss_delta = compute_loss(name, step) - compute_loss(name, -step)
        assert loss_delta == pytest.approx(2 * (gradient * step).sum(), rel=1e-4)


def test_batched_features_match_per_document_features():
    texts = [text for _, text in EDGE_CASE_ROWS[:-1]]
    batched = extract_passage_features(TextBlock.of(pa.array(texts)))
    per_document = [
        extract_passage_features(TextBlock.of(pa.array([text], pa.string())))
        for text in texts
    ]
    assert np.array_equal(
        batched.features, np.concatenate([bags.features for bags in per_document])
    )


def test_classifies_held_out_documents_and_attends_to_spam_passage(classifier):
    scored_rows = classifier.score(documents(ROWS[100:])).collect()
    assert all((row.score >= 0.5) == row.doc_id % 2 for row in scored_rows)
    assert all(
        np.argmax(row.attention) == 9 for row in scored_rows if row.doc_id % 2 == 0
    )


def test_accepted_rows_keep_all_their_columns(classifier):
    assert_rows_equal(
        classifier.accepted(documents(ROWS[100:])), documents(ROWS[101::2])
    )


def test_scoring_handles_edge_cases_and_empty_input(classifier):
    scored_rows = classifier.score(documents(EDGE_CASE_ROWS)).collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert len({round(row.score, 9) for row in scored_rows if not row.text}) == 1
    assert max(len(row.attention) for row in scored_rows) == 60_000 / 48
    assert classifier.score(documents()).isEmpty()


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    labels_df = make_df("doc_id long, quality int", LABELS)
    first_weights, second_weights = (
        fit_quality_classifier(df, labels_df, max_documents=8).network.weights["output"]
        for df in (documents(ROWS), documents(ROWS[::-1] * 2).coalesce(1))
    )
    assert np.array_equal(first_weights, second_weights) and first_weights.any()


@pytest.mark.parametrize("rows, options", [([], {}), (ROWS, {"max_bytes": 10})])
def test_scores_default_to_one_half_without_training_data(spark, rows, options):
    labels_df = make_df("doc_id long, quality int", LABELS)
    untrained = fit_quality_classifier(documents(rows), labels_df, **options)
    assert_rows_equal(
        untrained.score(documents(ROWS[:2])).select("score"), [(0.5,), (0.5,)]
    )
