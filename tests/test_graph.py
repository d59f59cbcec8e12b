"""Tests for link resolution and connected components on long chains, cycles and star graphs."""

from __future__ import annotations

from itertools import pairwise
from random import Random

from tapemill.operators.graph import connected_components, resolve_links
from tests.support import assert_rows, create_df


def test_links_resolve_to_terminal_node_or_cycle_minimum(spark):
    chain = [f"step {i:02}" for i in range(40)]
    # The nodes leading into the cycle sort before every node in the cycle.
    links = [
        *pairwise(chain),
        *pairwise("abzxyz"),
        ("self", "self"),
        ("to self", "self"),
        ("side", chain[20]),
    ]
    expected = [(node, chain[-1]) for node in (*chain[:-1], "side")]
    expected += [
        *((node, "x") for node in "abxyz"),
        ("self", "self"),
        ("to self", "self"),
    ]
    assert_rows(
        resolve_links(create_df(spark, "source string, target string", links)), expected
    )


def test_connected_components_are_labeled_by_minimum_node(spark):
    nodes = Random(7).sample(range(1_000), 330)
    path = nodes[:100]
    star = nodes[100:300]
    cycle = nodes[300:]
    edges = [
        *pairwise(path),
        *((leaf, star[0]) for leaf in star),
        *pairwise([*cycle, cycle[0], cycle[1]]),
    ]
    expected = [
        (node, min(component))
        for component in (path, star, cycle)
        for node in component
    ]
    assert_rows(connected_components(create_df(spark, "a int, b int", edges)), expected)
