"""Tests that sort-based exact deduplication finds the same groups as grouping by text."""

from hashlib import sha256
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from shelflife.llm import exact_dedup, queries
from shelflife.llm.documents import document_key, text_bytes
from shelflife.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.comparison import sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_TEXTS,
    frame,
    generate_text,
    run_reference_sql,
)

SHARED_PREFIX = generate_text(50, seed=0)
# Skewed input: half of the rows have the same text, and all rows share a long prefix.
SHARED_PREFIX_DOCUMENTS = [
    (n, SHARED_PREFIX + ("" if n % 2 else str(n % 30)), None) for n in range(600)
]


def test_sample_corpus_matches_reference_sql(spark, sample_export):
    actual_df = queries.exact_duplicate_groups(spark, sample_export)
    assert collect_sorted_rows(actual_df) == run_reference_sql(
        "exact_duplicate_groups", sample_export
    )


def test_edge_cases_match_reference_sql(spark, folder_of, many_partitions):
    variants = [
        "WORD",
        "word ",
        "É",
        "é",
        EDGE_CASE_TEXTS[-1] + "!",
        EDGE_CASE_TEXTS[-1].replace("a", "A"),
    ]
    variant_rows = [(doc_id, text, None) for doc_id, text in enumerate(variants, 1000)]
    folder = folder_of(
        documents=[
            *EDGE_CASE_DOCUMENTS,
            *variant_rows,
            (None, "Word", None),
            *SHARED_PREFIX_DOCUMENTS,
        ]
    )
    actual_df = queries.exact_duplicate_groups(spark, folder)
    assert collect_sorted_rows(actual_df) == run_reference_sql(
        "exact_duplicate_groups", folder
    )


@pytest.mark.parametrize("colliding", [False, True])
def test_groups_merge_across_partitions_even_with_hash_collisions(
    spark, many_partitions, monkeypatch, colliding
):
    if colliding:
        monkeypatch.setattr(F, "xxhash64", lambda *_: lit(0).cast("long"))
    ids_by_text = {}
    for doc_id, text, _ in SHARED_PREFIX_DOCUMENTS:
        ids_by_text.setdefault(text, []).append(doc_id)
    expected = sort_rows(
        (doc_id, ids[0], len(ids), doc_id == ids[0], sha256(text.encode()).hexdigest())
        for text, ids in ids_by_text.items()
        for doc_id in ids
    )
    assert (
        collect_sorted_rows(
            find_exact_duplicates(
                frame(spark, "documents", SHARED_PREFIX_DOCUMENTS)
            ).drop("key")
        )
        == expected
    )


@settings(deadline=None)
@given(
    st.lists(st.text("ab", max_size=3).map(str.encode), min_size=1), st.integers(1, 200)
)
def test_duplicate_runs_are_independent_of_batch_boundaries(contents, batch_bytes):
    contents.sort()
    prefixes = [content[:2] for content in contents]
    rows = [
        dict(
            key={"id": i, "hash": 0},
            content=content,
            start=prefixes[i],
            digest=0,
            position=i,
        )
        for i, content in enumerate(contents)
    ]
    with mock.patch.object(exact_dedup, "_BATCH_BYTES", batch_bytes):
        batches = list(
            exact_dedup._compare_adjacent_rows([pa.RecordBatch.from_pylist(rows)])
        )

    def expected_row(i, content):
        if contents.index(content) < i:
            return i, contents.index(content), None, None, None
        boundary_content = (
            content if prefixes[i] in (prefixes[0], prefixes[-1]) else None
        )
        return (
            i,
            i,
            contents.count(content),
            sha256(content).hexdigest(),
            boundary_content,
        )

    actual = (
        pa.Table.from_batches(batches)
        .sort_by("position")
        .drop_columns("key")
        .to_pylist()
    )
    assert [tuple(row.values()) for row in actual] == [
        expected_row(*row) for row in enumerate(contents)
    ]


def test_skewed_group_is_spread_across_partitions(spark, many_partitions):
    docs = frame(spark, "documents", SHARED_PREFIX_DOCUMENTS)
    keyed_df = docs.select(document_key("doc_id", "text"), text_bytes("text")).toDF(
        "key", "content"
    )
    partition_ids_df = exact_dedup._sort_by_content(keyed_df, "smallest").select(
        spark_partition_id()
    )
    partition_ids = [partition_id for (partition_id,) in partition_ids_df.collect()]
    assert (
        max(map(partition_ids.count, set(partition_ids)))
        < len(SHARED_PREFIX_DOCUMENTS) / 4
    )


def test_drop_exact_duplicates_keeps_one_unchanged_row_per_text(spark):
    docs = frame(spark, "documents", EDGE_CASE_DOCUMENTS)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = sort_rows(set(EDGE_CASE_DOCUMENTS) - {(1, "", "odd")})
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text", "source") == expected
