"""Test edit-distance neighbors, canonical forms and roots against brute force on synthetic words."""

import re
from collections import Counter
from itertools import product
from random import Random

import pytest

from shelflife.errors import InputError
from shelflife.llm import queries
from shelflife.llm.near_words import find_near_word_pairs
from shelflife.llm.spelling import extract_words, find_spelling_variants
from shelflife.operators.frames import create_local_df
from tests.comparison import sort_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, frame, read_stored_rows


def tokenize(text):
    return [
        token.encode().lower().decode()
        for token in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def find_edit_neighbors(words):
    alphabet = {"", *"".join(words)}

    def generate_edits(word):
        operations = product(range(len(word) + 1), alphabet, (0, 1))
        return {
            word[:i] + letter + word[i + num_deleted :]
            for i, letter, num_deleted in operations
        }

    return {word: generate_edits(word) & words - {word} for word in words}


def reference_variants(tokens):
    counts = {
        word: n for word, n in Counter(tokens).items() if len(word) >= 6 and n >= 5
    }
    neighbors = find_edit_neighbors(set(counts))
    canonical_forms = {}
    for word in filter(neighbors.get, counts):
        most_frequent = min(neighbors[word], key=lambda other: (-counts[other], other))
        if counts[most_frequent] >= 5 * counts[word]:
            canonical_forms[word] = most_frequent

    def find_root(word):
        return find_root(canonical_forms[word]) if word in canonical_forms else word

    return sort_rows(
        (
            word,
            canonical_forms.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(canonical_forms.get(word)),
        )
        for word, n in counts.items()
    )


@pytest.mark.parametrize("block_words", [3, 200, 100_000])
def test_finds_each_neighbor_pair_once_for_any_block_size(
    spark, many_partitions, settings, block_words
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng = Random(block_words)
    words = {"".join(rng.choices("abé🙂", k=rng.randint(1, 7))) for _ in range(1500)}
    words |= {f"sharedbeginning{word}" for word in sorted(words)[::3]}
    words |= {"x" * 300, "x" * 301, "x" * 150 + "a" + "x" * 150}
    word_counts_df = create_local_df(
        spark, [(word, 1) for word in (*words, "", None)], "word string, n long"
    )
    actual = (
        find_near_word_pairs(word_counts_df, block_words)
        .select("word", "other")
        .collect()
    )
    expected = [
        [a, b]
        for a, neighbors in find_edit_neighbors(words).items()
        for b in neighbors
        if a < b
    ]
    assert sorted(map(sorted, actual)) == sorted(expected)


def test_canonical_forms_and_roots_match_hand_computed_values(spark):
    counts = {"receive": 3125, "receve": 625, "receva": 125, "ruceva": 25, "rucevas": 5}
    counts |= {"coluor": 5, "recive": 4, "short": 9, "colour": 24, "coloux": 5}
    counts |= {"bakers": 5, "zakers": 25, "Éakers": 25}
    text = " ".join(f"{word.capitalize()}7" * n for word, n in counts.items())
    variants_df = find_spelling_variants(
        extract_words(frame(spark, "documents", [(1, text, None)]))
    )
    assert collect_sorted_rows(variants_df) == [
        ("bakers", "zakers", "zakers", 5, 2, 25),
        ("colour", None, "colour", 24, 1, None),
        ("coloux", None, "coloux", 5, 1, None),
        ("coluor", None, "coluor", 5, 0, None),
        ("receive", None, "receive", 3125, 1, None),
        ("receva", "receve", "receive", 125, 2, 625),
        ("receve", "receive", "receive", 625, 2, 3125),
        ("ruceva", "receva", "receive", 25, 2, 125),
        ("rucevas", "ruceva", "receive", 5, 1, 25),
        ("zakers", None, "zakers", 25, 2, None),
        ("Éakers", None, "Éakers", 25, 2, None),
    ]


def test_edge_case_documents_match_brute_force(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *[(9, "a" * 3000 + " ÀÀ×÷ÿÿĀ", None), (9, "A" * 3001, None)] * 5,
    ]
    variants_df = find_spelling_variants(
        extract_words(frame(spark, "documents", rows), 6)
    )
    assert collect_sorted_rows(variants_df) == reference_variants(
        token for _, text, _ in rows for token in tokenize(text)
    )


def test_rejects_ratio_that_allows_cycles(spark):
    with pytest.raises(InputError):
        find_spelling_variants(create_local_df(spark, [], "word string"), ratio=1)


def test_sample_corpus_matches_brute_force(spark, sample_export):
    texts = read_stored_rows(sample_export, "documents", "text")
    expected = reference_variants(
        token for (text,) in texts for token in tokenize(text)
    )
    assert (
        collect_sorted_rows(queries.spelling_groups(spark, sample_export)) == expected
    )
