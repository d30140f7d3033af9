"""Tests for latent space fitting and benchmark decontamination. The items are synthetic."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from factload.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    weighted_lcs,
)
from factload.llm.latent import (
    PASSAGE_WORDS,
    TERMS,
    split_passages,
    fit_latent_space,
    extract_normalized_words,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import assert_rows_equal, make_df

BENCHMARK_ITEMS = [generate_text(1000 + number, 14 + number) for number in range(90)]
EDGE_CASE_ITEMS = [(500, None), (501, ""), (502, "of the"), (0, BENCHMARK_ITEMS[0])]


def benchmark(items):
    return make_df("item_id long, text string, key int", [(*item, 0) for item in items])


def embed_passage(seed, passage):
    return f"{generate_text(seed, 40 + seed % 50)} {passage} {generate_text(seed + 7000, 60)}"


def get_matched_items(report):
    return [
        (row.doc_id, row.contaminated, [m.item_id for m in row.matches])
        for row in report
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 3), max_size=7), st.lists(st.integers(0, 3), max_size=9))
def test_weighted_lcs_matches_brute_force(item, region):
    def is_subsequence(words):
        remaining = iter(region)
        return all(word in remaining for word in words)

    candidates = (
        words for size in range(len(item) + 1) for words in combinations(item, size)
    )
    max_weight = max(
        sum(words) + len(words) for words in candidates if is_subsequence(words)
    )
    assert (
        weighted_lcs(np.array(item), np.array(item) + 1.0, np.array(region))
        == max_weight
    )


def test_latent_space_approximates_exact_svd(spark):
    texts = [
        replace_random_words(generate_text(seed % 6, 32), 5, seed)
        for seed in range(120)
    ]
    space = fit_latent_space([documents(enumerate(texts))], rank=6, power_iterations=1)
    terms = split_passages(
        extract_normalized_words(pa.array(texts)), PASSAGE_WORDS, PASSAGE_WORDS
    ).terms
    matrix = np.zeros((len(terms), TERMS))
    np.put_along_axis(matrix, terms, space.idf[terms], axis=1)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    optimal_energy = np.linalg.eigvalsh(matrix @ matrix.T)[-6:].sum()
    assert np.square(matrix @ space.basis).sum() > 0.98 * optimal_energy


def test_flags_copies_and_paraphrases_without_false_positives(spark):
    paraphrases = [
        replace_random_words(item, len(item.split()) // 8, 1).upper()
        for item in BENCHMARK_ITEMS
    ]
    injected_rows = [
        (n, embed_passage(n, text))
        for n, text in enumerate(BENCHMARK_ITEMS + paraphrases)
    ]
    clean_rows = [
        (300, embed_passage(300, " ".join(reversed(BENCHMARK_ITEMS[40].split())))),
        (301, embed_passage(301, " ".join(BENCHMARK_ITEMS[60].split()[:12]))),
        *((doc_id, generate_text(doc_id, 300)) for doc_id in range(302, 400)),
        *EDGE_CASE_ROWS,
    ]
    trailing_match_row = (None, f"{generate_text(1, 60_000)} “{BENCHMARK_ITEMS[5]}”")
    rows = [*injected_rows, *clean_rows, trailing_match_row, injected_rows[0]]
    items = [*enumerate(BENCHMARK_ITEMS), *EDGE_CASE_ITEMS]
    expected = [
        (doc_id, True, [doc_id % len(BENCHMARK_ITEMS)])
        for doc_id, _ in [*injected_rows, injected_rows[0]]
    ]
    expected += [(doc_id, False, []) for doc_id, _ in clean_rows] + [(None, True, [5])]
    report_df = find_contamination(documents(rows), benchmark(items))
    assert_rows_equal(get_matched_items(report_df.collect()), expected)


def test_recall_holds_with_far_more_items_than_dimensions(spark):
    items = [
        generate_text(10_000 + item_id, 20 + item_id % 40) for item_id in range(5000)
    ]
    paraphrases = [
        replace_random_words(item, len(item.split()) // 8, 1) for item in items[:400]
    ]
    rows = [
        (doc_id, embed_passage(doc_id, text)) for doc_id, text in enumerate(paraphrases)
    ]
    report_df = find_contamination(documents(rows), benchmark(enumerate(items))).where(
        "contaminated"
    )
    matches = get_matched_items(report_df.collect())
    assert all(item_ids == [doc_id] for doc_id, _, item_ids in matches)
    assert len(matches) >= 0.98 * len(rows)


def test_loose_paraphrase_is_flagged_only_with_matching_answer(spark):
    question = " ".join(f"term{number}" for number in range(20))
    paraphrase = replace_random_words(question, 8, seed=1)
    rows = [
        (1, f"{paraphrase} so it is 42 metres"),
        (2, f"{paraphrase} so it is 17 metres"),
    ]
    rows += [(doc_id, generate_text(doc_id, 900)) for doc_id in range(3, 40)]
    items_df = make_df(
        "item_id long, text string, answer string", [(7, question, "42 Metres.")]
    )
    report_df = find_contamination(documents(rows), items_df).where("contaminated")
    assert_rows_equal(report_df.select("doc_id", "matches.answer_found"), [(1, [True])])


def test_drop_contaminated_searches_all_blocks_and_preserves_clean_rows(spark):
    injected_rows = [
        (doc_id, embed_passage(doc_id, BENCHMARK_ITEMS[doc_id])) for doc_id in range(8)
    ]
    items_df = benchmark(enumerate(BENCHMARK_ITEMS[:8]))
    clean_df = drop_contaminated(
        documents(injected_rows + EDGE_CASE_ROWS), items_df, block_bytes=500
    )
    assert_rows_equal(clean_df, documents(EDGE_CASE_ROWS))


@pytest.mark.parametrize(
    "rows, items", [([], []), ([(1, BENCHMARK_ITEMS[0])], EDGE_CASE_ITEMS[:3])]
)
def test_empty_inputs_and_trivial_items_produce_no_matches(spark, rows, items):
    report = find_contamination(documents(rows), benchmark(items)).collect()
    assert get_matched_items(report) == [(doc_id, False, []) for doc_id, _ in rows]
