import random

import pytest

from tallystar.operators.graph import find_ancestors, connected_components
from tests.builders import make_df, collect_sorted_rows

EDGE_SCHEMA = {"a": "int", "b": "int"}


@pytest.mark.parametrize("seed", [0, 1])
def test_connected_components_with_long_chain_star_and_random_edges(spark, seed):
    rng = random.Random(seed)
    chain = rng.sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((299, n) for n in range(200, 300)),
        (7, 7),
        (900, 900),
    ]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(110)]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    assert collect_sorted_rows(
        connected_components(make_df(spark, EDGE_SCHEMA, edges))
    ) == sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


def test_ancestors_with_long_chain_cycles_and_unknown_parents(spark):
    parents = {n: n + 1 for n in range(20)} | {
        20: 17,
        30: 30,
        31: 30,
        40: 99,
        41: None,
        42: 40,
    }
    expected = set()
    for node in parents:
        ancestor = node
        while ancestor in parents and (node, ancestor) not in expected:
            expected.add((node, ancestor))
            ancestor = parents[ancestor]
    assert collect_sorted_rows(
        find_ancestors(make_df(spark, EDGE_SCHEMA, parents.items()))
    ) == sorted(expected)
