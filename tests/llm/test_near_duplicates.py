"""Tests for the Chosen Path similarity join and near-duplicate grouping."""

import random

import pytest

from factload import SettingsError
from factload.llm import near_duplicates
from factload.llm.chosen_path import ChosenPathSearch
from factload.llm.components import connected_components
from factload.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.brute_force import (
    find_connected_components,
    find_near_duplicate_rows,
    shingles,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import assert_rows_equal, make_df


def make_numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


@pytest.fixture
def passes(monkeypatch):
    """Record the input size of each exact verification pass, counting a text once per tile."""

    def record_input_size(verifier, tiled_df):
        row_counts.append(tiled_df.count())
        return original_links(verifier, tiled_df)

    row_counts = []
    original_links = near_duplicates._CandidateVerifier._links
    monkeypatch.setattr(near_duplicates._CandidateVerifier, "_links", record_input_size)
    return row_counts


@pytest.mark.parametrize("links_a_task", [70, 1000])
def test_connected_components_of_path_and_star_graphs(spark, links_a_task):
    rng = random.Random(1)
    path = rng.sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (7000, 7000),
    ]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(150)
    ]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(make_df("a long, b long", edges), links_a_task)
    assert_rows_equal(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_groups_match_all_pairs_comparison(spark):
    texts = [
        replace_random_words(generate_text(seed % 40, 150), seed // 40, seed)
        for seed in range(200)
    ]
    boundary_texts = [
        make_numbered_words(0, 104),
        make_numbered_words(0, 89),
        make_numbered_words(200, 304),
        make_numbered_words(200, 288),
    ]
    chained_texts = [
        make_numbered_words(1000 + 6 * step, 1104 + 6 * step) for step in range(12)
    ]
    short_texts = ["Two words", "two\tWORDS", "words two", "É", "é", "", "", None, " "]
    texts = dict(
        enumerate(
            [*texts, *boundary_texts, *chained_texts, *short_texts, *[texts[5]] * 50]
        )
    )
    groups_df = find_near_duplicate_groups(
        documents(texts.items()), ChosenPathSearch(0.85)
    )
    assert_rows_equal(groups_df, find_near_duplicate_rows(texts, "0.85"))


def test_splitting_dense_cluster_with_outliers_preserves_groups(spark):
    original = generate_text(1, 300)
    texts = {
        seed: replace_random_words(original, 1 + seed % 9, seed) for seed in range(150)
    }
    texts |= {
        200 + seed: f"{original[:900]} {generate_text(seed + 2, 150)}"
        for seed in range(30)
    }
    texts[999] = original
    search = ChosenPathSearch(0.85, leaf_size=12, chunk_size=64)
    groups_df = find_near_duplicate_groups(
        documents(texts.items()), search, block_documents=20
    )
    assert_rows_equal(groups_df, find_near_duplicate_rows(texts, "0.85"))


def test_variants_similar_only_to_original_need_one_verification_pass(spark, passes):
    texts = {
        seed: replace_random_words(generate_text(1, 300), 4, seed)
        for seed in range(120)
    } | {999: generate_text(1, 300)}
    groups_df = find_near_duplicate_groups(
        documents(texts.items()), ChosenPathSearch(0.85), block_documents=10
    )
    assert {row.component_id for row in groups_df.collect()} == {0} and len(passes) == 1


def test_templated_pages_avoid_all_pairs_comparison(spark, passes):
    # The template has 170 shingles. With 15 more each, two pages are exactly at the threshold.
    def make_page(number, num_unique_words):
        return f"{make_numbered_words(0, 174)} {make_numbered_words(1000 * number, 1000 * number + num_unique_words)}"

    texts = {number: make_page(number, 16) for number in range(1, 200)}
    texts |= {number: make_page(number, 15) for number in range(200, 204)}
    texts |= {300 + number: make_page(number, 17) for number in range(1, 4)}
    groups_df = find_near_duplicate_groups(
        documents(texts.items()), ChosenPathSearch(0.85), block_documents=10
    )
    assert_rows_equal(groups_df, find_near_duplicate_rows(texts, "0.85"))
    assert groups_df.where("NOT kept").count() == 6 and passes[1] <= 20


def test_edge_case_rows_form_singleton_groups(spark):
    rows = [*EDGE_CASE_ROWS, (None, "one")]
    expected = [(doc_id, len(shingles(text)), doc_id, True) for doc_id, text in rows]
    assert_rows_equal(find_near_duplicate_groups(documents(rows)), expected)
    assert find_near_duplicate_groups(documents()).isEmpty()


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    longest_text = EDGE_CASE_ROWS[-1][1]
    deduped_df = drop_near_duplicates(
        documents(
            [
                *EDGE_CASE_ROWS,
                (5, replace_random_words(longest_text, 900, 1)),
                (950, "ONE"),
            ]
        )
    )
    assert_rows_equal(
        deduped_df,
        documents(
            [*set(EDGE_CASE_ROWS[:-1]), (5, replace_random_words(longest_text, 900, 1))]
        ),
    )


def test_deduplication_without_broadcast_shuffles_each_join_side_once(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    deduped_df = drop_near_duplicates(
        documents([(1, generate_text(1, 50)), (2, generate_text(1, 50))])
    )
    assert (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("hashpartitioning")
        == 2
    )


def test_higher_recall_or_lower_similarity_requires_more_trees():
    assert (
        ChosenPathSearch(0.85, 0.9).trees
        < ChosenPathSearch(0.85).trees
        < ChosenPathSearch(0.6).trees
    )
    with pytest.raises(SettingsError):
        ChosenPathSearch(recall=1)
