"""Tests that the manifest matches a reference Merkle tree and flags only the rows that changed."""

from hashlib import sha256
from itertools import groupby

import pytest

from shelflife.llm import queries
from shelflife.llm.hash_tree import HashTree
from shelflife.llm.merkle import (
    DOCUMENT_FIELDS,
    Manifest,
    build_manifest,
    compute_root_from_proof,
)
from shelflife.operators.frames import create_local_df
from tests.comparison import sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    read_stored_rows,
    with_clashing_columns,
)

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def compute_root_and_proofs(hashes):
    proofs, depth = [[] for _ in hashes], 0
    while len(hashes) > 1:
        for leaf_index, proof in enumerate(proofs):
            i = leaf_index >> depth
            proof.append(
                (hashes[i - 1], "") if i % 2 else ("", "".join(hashes[i + 1 : i + 2]))
            )
        hashes, depth = [
            digest(*hashes[i : i + 2]) for i in range(0, len(hashes), 2)
        ], depth + 1
    return hashes[0], proofs


def reference_manifest(rows):
    """Return each row with its leaf, subroot, root and proof, computed level by level in memory."""

    def sort_key(row):
        doc_id, _, lang, _, _ = row
        return (
            lang is not None,
            (lang or "").encode(),
            doc_id is not None,
            doc_id,
            leaf_of(row),
        )

    groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[2])
    ]
    subtrees = [compute_root_and_proofs(list(map(leaf_of, group))) for group in groups]
    root, subroot_proofs = compute_root_and_proofs([subroot for subroot, _ in subtrees])
    return [
        (row, leaf_of(row), subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]


def ancestors(leaf, proof):
    return [leaf := digest(left, leaf, right) for left, right in proof]


def documents(spark, rows):
    return with_clashing_columns(create_local_df(spark, rows, SCHEMA)).repartition(3)


def assert_matches_reference_manifest(proofs_df, rows):
    assert collect_sorted_rows(proofs_df) == sort_rows(
        (row[0], *rest) for row, *rest in reference_manifest(rows)
    )


def test_leaf_update_copies_only_nodes_on_its_path():
    def collect_node_ids(node):
        return {id(node)}.union(*map(collect_node_ids, node.children))

    leaves = [digest(str(n)) for n in range(11)]
    subroot_proof = [("a", ""), ("", ""), ("", "b")]
    tree = HashTree.over(leaves, 4).under(subroot_proof)
    for i in range(11):
        updated_tree = tree.with_leaf(i, "new")
        assert updated_tree == HashTree.over(
            [*leaves[:i], "new", *leaves[i + 1 :]], 4
        ).under(subroot_proof)
        assert len(
            collect_node_ids(updated_tree.root) - collect_node_ids(tree.root)
        ) == 1 + 4 + len(subroot_proof)
        assert updated_tree.proof(i) == tree.proof(i)
    assert tree == HashTree.over(leaves, 4).under(subroot_proof)


@pytest.mark.parametrize("block_levels", [2, 10])
def test_varied_group_sizes_and_edge_cases_match_reference(
    spark, many_partitions, block_levels
):
    group_sizes = {
        None: 3,
        "": 1,
        "Z": 2,
        "de": 4,
        "en": 67,
        "fr": 5,
        "é": 16,
        "～": 17,
        "🙂": 8,
    }
    rows = [
        (7 * n - 20, None, lang, n, "text")
        for lang in group_sizes
        for n in range(group_sizes[lang])
    ]
    rows += [
        (doc_id, source, "odd", None, text)
        for doc_id, text, source in EDGE_CASE_DOCUMENTS
    ]
    rows += [(5, "hot", "repeats", 0, "")] * 40
    manifest = build_manifest(documents(spark, rows), block_levels=block_levels)
    assert_matches_reference_manifest(manifest.proofs(), rows)
    assert (
        manifest.proofs()
        .filter(compute_root_from_proof("leaf", "proof") != manifest.root())
        .isEmpty()
    )


def test_stored_manifest_detects_modified_deleted_and_added_rows(spark, tmp_path):
    rows = [(n, "web", "ab"[n % 2], n, f"text {n}") for n in range(1, 30)]
    rows += [(None, None, None, None, None), rows[4]]
    build_manifest(documents(spark, rows), f"{tmp_path}/manifest", block_levels=2)
    # Modify two adjacent leaves, move a row to another group, and change a null to an empty string.
    modified_rows = {
        1: (1, "web", "b", 2, "text 1"),
        3: (3, "web", "b", 3, "text 3 "),
        8: (8, "web", "b", 8, "text 8"),
        None: (None, None, None, None, ""),
    }
    added_row = (99, "web", "a", 0, "")
    current_rows = [
        added_row,
        *(modified_rows.get(row[0], row) for row in rows if row[0] != 20),
    ]

    expected = [(99, None, [], None, False)]
    for (doc_id, *_), leaf, _, root, proof in reference_manifest(rows):
        copied_nodes = (
            ancestors(leaf_of(modified_rows[doc_id]), proof)
            if doc_id in modified_rows
            else []
        )
        recomputed_root = None if doc_id == 20 else [root, *copied_nodes][-1]
        expected.append(
            (doc_id, leaf, copied_nodes, recomputed_root, recomputed_root == root)
        )
    verification_df = Manifest(spark, f"{tmp_path}/manifest").verify(
        documents(spark, current_rows)
    )
    columns = (
        "doc_id",
        "leaf",
        "ifnull(copied_nodes, array())",
        "folded_root",
        "verified",
    )
    assert collect_sorted_rows(verification_df.selectExpr(*columns)) == sort_rows(
        expected
    )


def test_root_is_leaf_hash_for_single_row_and_none_for_empty_input(spark):
    row = (1, "web", "en", 1, "a")
    modified_row = (1, "web", "en", 2, "a")
    verification_df = build_manifest(documents(spark, [row])).verify(
        documents(spark, [modified_row])
    )
    actual = collect_sorted_rows(
        verification_df, "subroot", "root", "proof", "folded_root", "verified"
    )
    assert actual == [(leaf_of(row), leaf_of(row), [], leaf_of(modified_row), False)]
    empty_manifest = build_manifest(documents(spark, []))
    assert (
        empty_manifest.root() is None
        and empty_manifest.verify(documents(spark, [])).collect() == []
    )


def test_sample_corpus_matches_reference_manifest(spark, sample_export):
    rows = read_stored_rows(sample_export, "documents", *DOCUMENT_FIELDS)
    assert_matches_reference_manifest(
        queries.manifest_proofs(spark, sample_export), rows
    )
