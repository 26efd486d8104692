"""Tests that compare pointer-doubling traversals with naive step-by-step traversals."""

import random

import pytest

from shelflife.operators import hierarchy
from shelflife.operators.frames import create_local_df
from shelflife.operators.table_graph import assign_topological_levels
from tests.comparison import sort_rows, collect_sorted_rows


def ring(start_id, length):
    return {start_id + n: start_id + (n + 1) % length for n in range(length)}


def make_chain(start_id, length, root_parent):
    return {start_id + n: start_id + n - 1 if n else root_parent for n in range(length)}


def generate_random_parents(seed):
    rng = random.Random(seed)
    return {
        n: rng.choice([None, *[rng.randrange(210)] * 9, *[n + 1] * 20])
        for n in range(200)
    }


HIERARCHY_CASES = {
    "deep chain and a broken one": {
        **make_chain(0, 300, None),
        **make_chain(1000, 17, -5),
    },
    "long ring with tails": {
        **ring(100, 70),
        **make_chain(0, 9, 120),
        **ring(500, 1),
        **ring(600, 2),
    },
    "ring of a power of two": ring(0, 16),
    "random": generate_random_parents(1),
}


def get_ancestor_path(parents, node):
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


def create_nodes_df(spark, parents):
    rows = [(node, parent, node % 53 == 2) for node, parent in parents.items()]
    return create_local_df(spark, rows, "node bigint, parent bigint, marked boolean")


@pytest.mark.parametrize("shape", HIERARCHY_CASES)
def test_root_ancestors_match_naive_traversal(spark, shape):
    parents, expected = HIERARCHY_CASES[shape], []
    for node in parents:
        path = get_ancestor_path(parents, node)
        next_parent = parents[path[-1]]
        if next_parent in parents:
            expected.append((node, "cyclic", None, None))
        else:
            status = "rooted" if next_parent is None else "broken"
            expected.append((node, status, path[-1], len(path) - 1))
    assert collect_sorted_rows(
        hierarchy.find_root_ancestors(create_nodes_df(spark, parents))
    ) == sort_rows(expected)


@pytest.mark.parametrize("shape", HIERARCHY_CASES)
def test_subtree_totals_match_naive_traversal(spark, shape):
    parents = HIERARCHY_CASES[shape]
    subtrees = {node: {} for node in parents}
    for node in parents:
        for depth, ancestor in enumerate(get_ancestor_path(parents, node)):
            subtrees[ancestor][node] = depth
    expected = []
    for node, subtree in subtrees.items():
        marked_depths = [
            depth for descendant, depth in subtree.items() if descendant % 53 == 2
        ]
        height = None if parents[node] in subtree else max(subtree.values())
        expected.append(
            (
                node,
                len(subtree),
                len(marked_depths),
                min(marked_depths, default=None),
                height,
            )
        )
    assert collect_sorted_rows(
        hierarchy.compute_subtree_totals(create_nodes_df(spark, parents))
    ) == sort_rows(expected)


def test_topological_level_uses_longest_chain_of_dependents(spark):
    chain_edges = [(f"t{n:02}", f"t{n + 1:02}") for n in range(11)]
    edges = [
        *chain_edges,
        ("t00", "t11"),
        ("t06", "t04"),
        ("t11", "t11"),
        ("view", "t00"),
    ]
    tables_df = create_local_df(
        spark, [(f"t{n:02}",) for n in range(12)], "name string"
    )
    levels_df = assign_topological_levels(
        tables_df, create_local_df(spark, edges, "child string, parent string")
    )
    names, levels, components, cyclic_flags = zip(*collect_sorted_rows(levels_df))
    assert levels == (1, 2, 3, 4, 5, 5, 5, 6, 7, 8, 9, 10)
    assert components == (*names[:5], "t04", "t04", *names[7:])
    assert [name for name, is_cyclic in zip(names, cyclic_flags) if is_cyclic] == [
        "t04",
        "t05",
        "t06",
        "t11",
    ]
