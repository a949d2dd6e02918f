import random

import pytest

from tallyloom.operators.graph import connected_components, resolve_successors
from tests.helpers import assert_same_rows, compute_connected_components


@pytest.mark.parametrize("edges_per_task", [200_000, 60])
def test_connected_components_on_long_path_star_and_random_edges(spark, edges_per_task):
    rng = random.Random(4)
    path = [f"path {i}" for i in rng.sample(range(10_000), 300)]
    edges = list(zip(path, path[1:]))
    edges += [("𝒽ub", f"ｓpoke {i}") for i in range(100)]
    edges += [(f"n{rng.randrange(150)}", f"n{rng.randrange(150)}") for _ in range(80)]
    edges += [("", "named after the empty one"), ("alone", "alone"), *edges[:5]]
    rng.shuffle(edges)
    edges_df = spark.createDataFrame([*edges, (None, "n1")], "one string, other string")
    expected = [
        (node, min_node)
        for node, min_node in compute_connected_components(edges).items()
        if node != min_node
    ]
    assert_same_rows(connected_components(edges_df, edges_per_task), expected)


def test_resolve_successors_handles_terminal_nodes_unknown_nodes_and_cycles(spark):
    edges = [(node, node + 1) for node in range(37)] + [
        (37, None),
        (50, 99),
        (60, 61),
        (61, 62),
        (62, 61),
    ]
    expected = [(node, 37, 37 - node) for node in range(38)] + [(50, 99, 1)]
    expected += [(node, None, None) for node in (60, 61, 62)]
    assert_same_rows(
        resolve_successors(spark.createDataFrame(edges, "node long, successor long")),
        expected,
    )
