"""Test pruned top-k vector search against brute-force scoring."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelflife.llm import queries, top_k
from shelflife.operators.frames import create_local_df
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import frame, run_reference_sql

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors, query_vectors, k):
    hits = []
    for query_id, query in query_vectors:
        scored = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in vectors
        ]
        top_hits = sorted(hit for hit in scored if hit[1] != query_id)[:k]
        hits += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_hits, 1)
        ]
    return sorted(hits)


def test_sample_corpus_matches_reference_sql(spark, sample_export):
    result_df = queries.nearest_vectors(spark, sample_export)
    assert collect_sorted_rows(result_df) == run_reference_sql(
        "nearest_vectors", sample_export
    )


def test_excludes_invalid_vectors(spark):
    invalid_vectors = [None, [None, 1.0], [float("nan"), 1.0], [1.0, float("-inf")]]
    rows = [
        *enumerate(invalid_vectors),
        (4, [0.5, -0.0004]),
        (None, [1.0, 1.0]),
        (5, [1.0, 1.0]),
    ]
    quantized_col = top_k.quantize("embedding", 1024)
    vectors_df = frame(spark, "embeddings", rows).withColumn("vector", quantized_col)
    result_df = top_k.search(top_k.build_index(vectors_df), vectors_df)
    assert collect_sorted_rows(result_df) == [
        (4, 1, 5, 511 * 1024),
        (5, 1, 4, 511 * 1024),
    ]


def test_breaks_ties_by_smaller_id_across_blocks_shards_and_batches(
    spark, many_partitions
):
    vectors = list(
        enumerate(np.random.default_rng(0).integers(-2, 3, (400, 3)).tolist(), -200)
    )
    index = top_k.build_index(
        create_local_df(spark, vectors, VECTORS_SCHEMA), block_rows=4
    )
    queries_df = create_local_df(spark, vectors[::20], VECTORS_SCHEMA)
    result_df = top_k.search(index, queries_df, k=7, shard_blocks=10, batch_queries=6)
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        vectors, vectors[::20], 7
    )


def test_handles_duplicates_mixed_dimensions_and_large_values(spark):
    large_vectors = [(5, [2**31 + 1, -(2**31), 3]), (6, [2**31 + 1, 2**31, 2**31])]
    vectors = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, []),
        (3, [-5]),
        (4, [1] * 3000),
        *large_vectors,
    ]
    vectors_df = create_local_df(spark, vectors, VECTORS_SCHEMA)
    result_df = top_k.search(top_k.build_index(vectors_df, block_rows=2), vectors_df)
    assert collect_sorted_rows(result_df) == brute_force_top_k(vectors, vectors[1:], 10)


def test_score_saturates_on_int64_overflow(spark):
    vectors_df = create_local_df(
        spark, [(1, [2**40]), (2, [2**40]), (3, [-(2**40)])], VECTORS_SCHEMA
    )
    result_df = top_k.search(
        top_k.build_index(vectors_df), vectors_df.filter("vec_id = 1")
    )
    assert collect_sorted_rows(result_df) == [
        (1, 1, 2, 2**63 - 1),
        (1, 2, 3, 1 - 2**63),
    ]


@settings(deadline=None)
@given(
    st.sampled_from([0, 2**25, 2**26, 2**27, 2**30]),
    st.lists(
        st.tuples(st.integers(-2, 2), st.integers(-2, 2)), min_size=1, max_size=60
    ),
    st.integers(1, 5),
    st.integers(1, 12),
)
def test_scores_are_exact_around_float64_precision_limit(
    base_value, offsets, block_rows, k
):
    matrix = base_value + np.array(offsets)
    ids = np.arange(len(offsets)) - 30
    batch = pa.record_batch({"id": ids, "vector": matrix.tolist()})
    shard = top_k.Shard(pa.table(top_k.build_index_blocks(batch, block_rows)))
    _, hit_ids, scores = shard.search(ids, matrix, k)
    vectors = list(zip(ids.tolist(), matrix.tolist()))
    assert list(zip(hit_ids, scores)) == [
        hit[2:] for hit in brute_force_top_k(vectors, vectors, k)
    ]


def test_prunes_most_blocks_when_vectors_are_clustered_by_id():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-100, 100, (50, 16)).repeat(32, axis=0)
    matrix = centroids + rng.integers(-5, 5, centroids.shape)
    batch = pa.record_batch({"id": range(len(matrix)), "vector": matrix.tolist()})
    shard = top_k.Shard(pa.table(top_k.build_index_blocks(batch, 16)))
    query_ids = np.arange(0, len(matrix), 100)
    _, hit_ids, _ = shard.search(query_ids, matrix[query_ids], k=5)
    vectors = list(enumerate(matrix.tolist()))
    assert hit_ids.tolist() == [
        hit[2] for hit in brute_force_top_k(vectors, vectors[::100], 5)
    ]
    assert shard.blocks_scored < 0.1 * len(query_ids) * len(shard.ids)
