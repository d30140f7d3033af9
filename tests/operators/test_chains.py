"""Test parent-child hierarchy traversal against a naive node-by-node implementation."""

import random
from collections import Counter

import pytest

from factload.operators.chains import ParentChains
from tests.support import assert_rows_equal, make_df


def random_links(seed):
    rng = random.Random(seed)
    return {node: rng.choice([None, 99, *range(40)]) for node in range(40)}


LINKS = {
    "none": {},
    "only roots": {1: None, 2: 99},
    "long chain": {node: node - 1 for node in range(70)},
    "loops with tails": {
        1: 1,
        2: 1,
        3: 4,
        4: 5,
        5: 3,
        6: 3,
        7: 6,
        8: 7,
        9: None,
        10: 9,
    },
    "random": random_links(seed=7),
}


def walk(links, node):
    """Return the path up from ``node`` and whether it reaches a root rather than a cycle."""
    path = [node]
    while links[path[-1]] in links:
        if links[path[-1]] in path:
            return path, False
        path.append(links[path[-1]])
    return path, True


@pytest.mark.parametrize("links", LINKS.values(), ids=LINKS)
def test_roots_and_rollups_match_naive_traversal(spark, links):
    weights = {node: node + 1 for node in links if node % 3}
    expected_roots, expected_totals = [], Counter()
    for node in links:
        path, has_root = walk(links, node)
        expected_roots.append(
            (node, path[-1], len(path) - 1) if has_root else (node, None, None)
        )
        expected_totals.update(dict.fromkeys(path, weights.get(node, 0)))

    chains = ParentChains.follow(
        make_df("id int, parent int", links.items()), "id", "parent"
    )
    assert_rows_equal(chains.roots(), expected_roots)
    rollup_df = chains.roll_up(
        make_df("id int, weight bigint", weights.items()), "weight"
    )
    assert_rows_equal(rollup_df, [(node, expected_totals[node]) for node in links])
    assert len(chains.shortcuts) <= 2 + len(links).bit_length()
