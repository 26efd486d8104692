"""Test SimHash fingerprints, pigeonhole search and connected components against brute force."""

import re
from itertools import combinations, pairwise, product
from random import Random

import numpy as np
import pytest
import xxhash

from shelflife.llm import components, pigeonhole, queries
from shelflife.llm.components import EDGE_SCHEMA, connected_components, spanning_edges
from shelflife.llm.pigeonhole import (
    allocate_thresholds,
    group_bits,
    find_hamming_edges,
    choose_partition_count,
)
from shelflife.llm.simhash import drop_near_duplicates
from shelflife.operators.frames import create_local_df
from tests.comparison import sort_rows, collect_sorted_rows, collect_sorted_values
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, frame, generate_text, read_stored_rows


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingle_starts = range(max(len(words) - 3, bool(words)))
    hashes = [
        xxhash.xxh64(" ".join(words[i : i + 4]).encode(), 42).intdigest()
        for i in shingle_starts
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def reference_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def group_by_hamming_distance(fingerprints, distance):
    pairs = combinations(fingerprints, 2)
    edges = (
        pair for pair in pairs if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= distance
    )
    return reference_components(fingerprints, edges)


def assert_matches_brute_force(spark, folder):
    rows = read_stored_rows(folder, "documents", "doc_id", "text")
    docs = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = group_by_hamming_distance({fingerprint for _, fingerprint in docs}, 4)

    def get_component_id(fingerprint):
        ids = [doc_id for doc_id, other in docs if other in groups[fingerprint]]
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    expected = sort_rows(
        (doc_id, f"{fp:016x}", get_component_id(fp)) for doc_id, fp in docs
    )
    assert (
        collect_sorted_rows(queries.near_duplicate_components(spark, folder))
        == expected
    )


def test_sample_corpus_matches_brute_force(spark, sample_export):
    assert_matches_brute_force(spark, sample_export)


def test_edge_case_documents_match_brute_force(spark, folder_of):
    assert_matches_brute_force(
        spark, folder_of(documents=[*EDGE_CASE_DOCUMENTS, (None, "WORD", None)])
    )


@pytest.mark.parametrize(
    ("distance", "partitions", "probe_cost"),
    [(4, 3, 64), (4, 2, 64), (4, 4, 0), (3, 2, 64), (0, 3, 64)],
)
def test_hamming_edges_preserve_connectivity_for_chains_clusters_and_skewed_bits(
    spark, monkeypatch, distance, partitions, probe_cost
):
    monkeypatch.setattr(pigeonhole, "_PROBE_COST", probe_cost)
    rng = Random(distance)

    def flip_random_bits(fingerprint, num_bits):
        return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    chain = [rng.getrandbits(64)]
    for _ in range(400):
        chain.append(flip_random_bits(chain[-1], rng.randint(distance, distance + 1)))
    cluster = [flip_random_bits(chain[0], rng.randint(0, 5)) for _ in range(300)]
    skewed = [rng.getrandbits(24) for _ in range(300)]
    fingerprints = {unsigned - 2**63 for unsigned in chain + cluster + skewed}
    fingerprints_df = create_local_df(spark, zip(fingerprints), "fingerprint long")
    edges = collect_sorted_rows(
        find_hamming_edges(fingerprints_df, distance, partitions, cell_size=16)
    )
    assert reference_components(fingerprints, edges) == group_by_hamming_distance(
        fingerprints, distance
    )


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).exponential(size=(3, 50, 5)).cumsum(axis=2)
    valid_allocations = [
        allocation
        for allocation in product(range(-1, 5), repeat=3)
        if sum(allocation) == 4 - 3 + 1
    ]

    def find_cheapest_allocation(row):
        return min(
            valid_allocations,
            key=lambda allocation: sum(
                row[i, t] for i, t in enumerate(allocation) if t >= 0
            ),
        )

    expected = list(map(find_cheapest_allocation, costs.swapaxes(0, 1)))
    assert list(map(tuple, allocate_thresholds(costs).T)) == expected
    assert len(set(expected)) > 5


def test_correlated_bits_share_a_partition():
    signs = np.random.default_rng(0).choice([-1, 1], (500, 4))[:, np.arange(64) % 4]
    partitions = group_bits(signs.T @ signs, 4)
    assert sorted(map(sorted, partitions)) == [
        list(range(first, 64, 4)) for first in range(4)
    ]


def test_connected_components_of_path_and_star_graphs_across_partitions(
    spark, many_partitions
):
    path = Random(0).sample(range(200), 200)
    star_edges = [
        (hub, hub + step * leaf)
        for hub, step in ((1000, 1), (3000, -1))
        for leaf in path
    ]
    edges = [
        (max(edge), min(edge))
        for edge in (*pairwise(path), *star_edges)
        if edge[0] != edge[1]
    ]
    actual = collect_sorted_rows(
        connected_components(create_local_df(spark, edges * 2, EDGE_SCHEMA))
    )
    groups = [
        (node, {other for other, other_root in actual if other_root == root})
        for node, root in actual
    ]
    assert groups == sorted(
        reference_components({n for edge in edges for n in edge}, edges).items()
    )


def test_spanning_edges_preserve_connectivity_with_bounded_memory(monkeypatch):
    monkeypatch.setattr(components, "_HELD_EDGES", 64)
    edge_batches = np.random.default_rng(0).integers(0, 500, (30, 2, 10))
    reduced_edges = [
        edge
        for batch in spanning_edges(edge_batches)
        for edge in zip(*batch.to_pydict().values())
    ]
    assert reference_components(range(500), reduced_edges) == reference_components(
        range(500), np.hstack(edge_batches).T
    )


def test_drop_near_duplicates_keeps_smallest_id_per_group(spark):
    text = generate_text(3000, seed=2)
    rows = [
        (5, text),
        (5, text),
        (5, "unrelated"),
        (7, text + " end"),
        (None, text),
        (8, None),
    ]
    docs_df = frame(spark, "documents", [(*row, None) for row in [*rows, (9, " ")]])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_values(deduplicated_df, "doc_id") == [5, 5, 8]


def test_partition_count_depends_on_corpus_size_and_distance():
    counts = [
        choose_partition_count(num_fingerprints, 4)
        for num_fingerprints in (0, 10**9, 2 * 10**9, 10**11)
    ]
    assert counts == [3, 3, 2, 2]
    # At distance 10, four partitions need 428 probes at a cost of 79 each; five need 131 at 308.
    assert [choose_partition_count(10**6, distance) for distance in (0, 3, 10)] == [
        2,
        2,
        4,
    ]
