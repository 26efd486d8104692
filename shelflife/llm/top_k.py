"""Exact top-k search by integer inner product, with block-max pruning."""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from shelflife.errors import InputError
from shelflife.llm.batches import flatten_lists
from shelflife.session import materialize

_INT64_INFO = np.iinfo(np.int64)
_BLOCK_SCHEMA = (
    "ids array<long>, forward array<long>, maxima array<long>, minima array<long>"
)
_HIT_SCHEMA = "query_id long, query_hash long, vec_id long, score long"
_MAX_GATHERED_VALUES = 1 << 21
_MAX_EXACT_FLOAT64_INT = 1 << 53


def quantize(vector: Column | str, scale: float) -> Column:
    """``floor(scale * x)`` of each component; null if the vector or any is null or not finite."""
    doubles = transform(vector, lambda x: x.cast("double"))
    # NaN compares as greater than infinity.
    finite = forall(doubles, lambda x: F.abs(x) < float("inf"))
    return when(finite, transform(doubles, lambda x: floor(x * scale)))


def _to_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Vectors as the rows of a matrix, padded with zeros or cut to ``width``."""
    values, offsets = flatten_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(vectors), lengths.max(initial=width or 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def _clip_to_int64(exact: np.ndarray) -> np.ndarray:
    return exact.clip(-_INT64_INFO.max, _INT64_INFO.max).astype(np.int64)


def _merge_top_k(
    best_ids: np.ndarray, best_scores: np.ndarray, hits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge ``hits``, whose rows are query rows, ids and scores, into each query's best."""
    queries = np.arange(len(best_ids))
    k = best_ids.shape[1]
    held = np.stack([queries.repeat(k), best_ids.ravel(), best_scores.ravel()])
    rows, ids, scores = np.hstack([held, hits])
    order = np.lexsort((ids, ~scores, rows))
    top = order[rows[order].searchsorted(queries)[:, None] + np.arange(k)]
    return ids[top], scores[top]


class Shard:
    """Some blocks of the index, in memory."""

    def __init__(self, blocks: pa.Table) -> None:
        self.maxima = _to_matrix(blocks["maxima"].combine_chunks())
        self.minima = _to_matrix(blocks["minima"].combine_chunks())
        self.ids = _to_matrix(blocks["ids"].combine_chunks())
        self.width = self.maxima.shape[1]
        self.filled = np.zeros(self.ids.shape, bool)
        self.forward = np.zeros((*self.ids.shape, self.width), np.int64)
        for block, (ids, forward) in enumerate(zip(blocks["ids"], blocks["forward"])):
            vectors = forward.values.to_numpy().reshape(len(ids), -1)
            self.filled[block, : len(ids)] = True
            self.forward[block, : len(ids), : vectors.shape[1]] = vectors
        self.blocks_scored = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The row of the query, the id and the score of each query's ``k`` best hits.

        Each query scores its own blocks from the highest bound down, until the next bound is below
        its kth score; an equal bound may still hide a tie. All queries advance together, in strides
        that double, so a block is read once for all that want it, at twice the blocks at worst.
        """
        queries = self._with_exact_type(queries)
        bounds = (
            np.maximum(queries, 0) @ self.maxima.T
            + np.minimum(queries, 0) @ self.minima.T
        )
        bounds = _clip_to_int64(bounds)
        order = np.argsort(-bounds, axis=1)
        bounds = np.take_along_axis(bounds, order, axis=1)
        best_scores = np.full((len(queries), k), _INT64_INFO.min)
        best_ids = np.zeros_like(best_scores)
        done = 0
        longest_stride = _MAX_GATHERED_VALUES // (len(queries) * self.ids.shape[1])
        while True:
            stride = max(1, min(done, longest_stride))
            rows, turns = np.nonzero(
                bounds[:, done : done + stride] >= best_scores[:, -1:]
            )
            if not len(rows):
                break
            blocks = order[rows, done + turns]
            scores = self._score(queries, rows, blocks)
            pairs, places = np.nonzero(
                (scores >= best_scores[rows, -1:]) & self.filled[blocks]
            )
            rows = rows[pairs]
            ids = self.ids[blocks[pairs], places]
            scores = scores[pairs, places]
            better = (scores > best_scores[rows, -1]) | (ids < best_ids[rows, -1])
            hits = np.stack([rows, ids, scores])[:, better & (ids != query_ids[rows])]
            best_ids, best_scores = _merge_top_k(best_ids, best_scores, hits)
            done += stride
        hit = best_scores > _INT64_INFO.min
        return hit.nonzero()[0], best_ids[hit], best_scores[hit]

    def _with_exact_type(self, queries: np.ndarray) -> np.ndarray:
        """The queries in the fastest type in which no sum of products rounds or overflows."""
        largest = max(int(self.maxima.max()), -int(self.minima.min()))
        reach = largest * max(int(queries.max()), -int(queries.min())) * self.width
        if reach <= _MAX_EXACT_FLOAT64_INT:
            return queries.astype(np.float64)
        return queries if reach <= _INT64_INFO.max else queries.astype(object)

    def _score(
        self, queries: np.ndarray, rows: np.ndarray, blocks: np.ndarray
    ) -> np.ndarray:
        """For each pair of a query's row and a block, the scores of the block's vectors."""
        self.blocks_scored += len(blocks)
        scores = np.empty((len(blocks), self.ids.shape[1]), queries.dtype)
        by_block = blocks.argsort()
        for pairs in np.split(by_block, np.flatnonzero(np.diff(blocks[by_block])) + 1):
            forward = self.forward[blocks[pairs[0]]].astype(queries.dtype)
            scores[pairs] = queries[rows[pairs]] @ forward.T
        return _clip_to_int64(scores)


def build_index_blocks(rows: pa.RecordBatch, block_rows: int) -> pa.RecordBatch:
    """Runs of ``id`` and ``vector`` as blocks: a forward index and each term's extremes."""
    ids, blocks = rows["id"].to_numpy(), []
    for first in range(0, len(rows), block_rows):
        part = slice(first, first + block_rows)
        vectors = _to_matrix(rows["vector"][part])
        extremes = {"maxima": vectors.max(axis=0), "minima": vectors.min(axis=0)}
        blocks.append({"ids": ids[part], "forward": vectors.ravel(), **extremes})
    return pa.RecordBatch.from_pylist(blocks)


def _select_valid_vectors(rows: DataFrame, vec_id: str, vector: str) -> DataFrame:
    typed = rows.select(col(vec_id).cast("long"), col(vector).cast("array<long>"))
    return typed.toDF("id", "vector").dropna()


def build_index(
    vectors: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "vector",
    block_rows: int = 32,
) -> DataFrame:
    """Every vector, in blocks of up to ``block_rows`` neighbouring ids.

    Pruning gains most where neighbouring ids hold similar or sparse vectors.
    """
    order = [col("id"), xxhash64("vector")]
    rows = (
        _select_valid_vectors(vectors, vec_id, vector)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
    )
    return materialize(
        rows.mapInArrow(
            lambda batches: (build_index_blocks(run, block_rows) for run in batches),
            _BLOCK_SCHEMA,
        )
    )


def _replicate_across_grid(
    rows: DataFrame, key: Column, own: tuple[str, int], other: tuple[str, int]
) -> DataFrame:
    """Put each row in one line of a grid of tasks, by ``key``, and repeat it along that line."""
    (own_name, own_count), (other_name, other_count) = own, other
    return rows.select(
        "*",
        pmod(key, own_count).cast("int").alias(own_name),
        explode(sequence(lit(0), lit(other_count - 1))).alias(other_name),
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    vec_id: str = "vec_id",
    vector: str = "vector",
    shard_blocks: int = 2048,
    batch_queries: int = 16_384,
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` best vectors.

    A task holds about ``shard_blocks`` blocks and ``batch_queries`` queries, so neither side has to
    fit anywhere whole; the best hits of the shards are then merged.

    Ties go to the smaller id. A query never finds its own id, and gets fewer rows if there are
    fewer candidates. Rows with a null id or vector take no part. Shorter vectors count as padded
    with zeros, and a score beyond 64 bits stops at their limit. Repeated candidates rank one after
    the other; a repeated query is answered once, and each vector under a shared query id gets its
    own ranking. Other columns are ignored, and an empty side gives an empty result.
    """
    if k < 1:
        raise InputError("k must be at least 1")

    def search_tile(blocks: pa.Table, asked: pa.Table) -> pa.Table:
        query_ids = asked["id"].to_numpy()
        hashes = asked["hash"].to_numpy()
        hits = [np.empty((4, 0), np.int64)]
        if len(blocks):
            shard = Shard(blocks)
            vectors = _to_matrix(asked["vector"].combine_chunks(), shard.width)
            step = ceil(_MAX_GATHERED_VALUES / max(shard.forward[0].size, len(blocks)))
            for first in range(0, len(asked), step):
                part = slice(first, first + step)
                rows, ids, scores = shard.search(query_ids[part], vectors[part], k)
                hits.append([query_ids[part][rows], hashes[part][rows], ids, scores])
        return pa.table(
            list(np.hstack(hits)), ["query_id", "query_hash", "vec_id", "score"]
        )

    asked = _select_valid_vectors(queries, vec_id, vector).distinct()
    asked = materialize(asked.withColumn("hash", xxhash64("id", "vector")))
    batches = max(1, ceil(asked.count() / batch_queries))
    idle_cores = ceil(index.sparkSession.sparkContext.defaultParallelism / batches)
    shards = max(idle_cores, ceil(index.count() / shard_blocks))
    by_shard = ("shard", shards)
    by_batch = ("batch", batches)
    blocks = _replicate_across_grid(index, xxhash64("ids"), by_shard, by_batch).groupBy(
        "shard", "batch"
    )
    asked = _replicate_across_grid(asked, col("hash"), by_batch, by_shard).groupBy(
        "shard", "batch"
    )
    hits = blocks.cogroup(asked).applyInArrow(search_tile, _HIT_SCHEMA)

    best_first = Window.partitionBy("query_id", "query_hash").orderBy(
        desc("score"), "vec_id"
    )
    ranked = hits.withColumn("rank", row_number().over(best_first))
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")
