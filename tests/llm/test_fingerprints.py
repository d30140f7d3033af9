"""Tests for MinHash fingerprints and their Jaccard similarity estimates."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from factload import SettingsError
from factload.llm.fingerprints import (
    Fingerprinter,
    add_fingerprints,
    fingerprint_to_hex,
)
from tests.llm.brute_force import jaccard, shingles
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import get_executed_plan, make_df


def compute_similarities(pairs, fingerprinter=Fingerprinter()):
    fingerprints = (fingerprinter.fingerprint(col(name)) for name in ("a", "b"))
    result_df = make_df("a string, b string", pairs).select(
        fingerprinter.likeness(*fingerprints)
    )
    return [value for (value,) in result_df.collect()]


@pytest.mark.parametrize(
    "words, bits, spread", [(400, 4, 0.06), (400, 1, 0.11), (14, 8, 0.08)]
)
def test_jaccard_similarity_estimate_is_unbiased(spark, words, bits, spread):
    texts = [generate_text(seed, words) for seed in range(200)]
    pairs = [
        (text, replace_random_words(text, 1 + n % (words // 8), n))
        for n, text in enumerate(texts)
    ]
    exact = [float(jaccard(shingles(a), shingles(b))) for a, b in pairs]
    errors = np.subtract(compute_similarities(pairs, Fingerprinter(bits=bits)), exact)
    assert abs(errors.mean()) < 0.015 and errors.std() < spread


def test_short_texts_are_similar_only_when_equal_after_normalization(spark):
    equal_pairs = [("One two", " one\n TWO "), (None, ""), ("", " ")]
    different_pairs = [("one", "two"), ("", "one"), ("one two", "two one")]
    similarities = compute_similarities(equal_pairs + different_pairs)
    assert similarities[:3] == [1, 1, 1] and all(
        0 <= value <= 1 for value in similarities
    )
    unrelated_pairs = [(f"word{number}", f"other{number}") for number in range(100)]
    assert max(compute_similarities(different_pairs + unrelated_pairs)) < 0.15


def test_fingerprints_edge_case_rows_without_python_udf_or_shuffle(spark):
    fingerprinted_df = add_fingerprints(
        documents(EDGE_CASE_ROWS).withColumn("fingerprint", lit(0))
    )
    rows = fingerprinted_df.select(
        "text", fingerprint_to_hex(col("fingerprint"))
    ).collect()
    assert [len(hex_digits) for _, hex_digits in rows] == [128] * len(EDGE_CASE_ROWS)
    assert len(set(rows)) == len({text for text, _ in rows})
    plan = get_executed_plan(
        add_fingerprints(spark.range(3).selectExpr("string(id) AS text"))
    )
    assert "Python" not in plan and "Exchange" not in plan
    assert add_fingerprints(documents()).isEmpty()


@pytest.mark.parametrize("settings", [{"bins": 100}, {"bits": 3}, {"bins": 8}])
def test_rejects_invalid_settings(settings):
    with pytest.raises(SettingsError):
        Fingerprinter(**settings)
