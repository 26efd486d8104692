"""Sort-based exact deduplication that compares full document text."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    collect_list,
    desc_nulls_last,
    explode,
    monotonically_increasing_id,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import BinaryType

from shelflife.llm.batches import rebatch_by_size
from shelflife.llm.documents import (
    document_key,
    require_integer_ids,
    select_documents_by_key,
    text_bytes,
)
from shelflife.operators.joins import lookup_join
from shelflife.session import materialize

Normaliser = Callable[[str], Column]
KeepStrategy = Literal["smallest", "largest"]

_RANGE_KEY_PREFIX_BYTES = 32
_BATCH_BYTES = 4 << 20

# A run is a sequence of equal texts within one partition, identified by the position of its first
# row (the head). Only the head has ``size`` and ``sha256``, plus ``content`` if the run may
# continue in another partition.
_RUN_SCHEMA = pa.schema(
    {
        "key": pa.struct({"id": pa.int64(), "hash": pa.int64()}),
        "position": pa.int64(),
        "run": pa.int64(),
        "size": pa.int64(),
        "sha256": pa.string(),
        "content": pa.binary(),
    }
)


@arrow_udf(BinaryType())
def _lower_ascii(content: pa.Array) -> pa.Array:
    return pc.ascii_lower(content.cast(pa.string(), safe=False)).cast(pa.binary())


def ascii_lowercase(text: str) -> Column:
    """Return a text column as bytes with A-Z lowercased, treating null as an empty string."""
    return _lower_ascii(text_bytes(text))


def _changes(values: pa.Array) -> np.ndarray:
    """Return a mask of values that differ from their predecessor. The first is always true."""
    return np.append(
        True, pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)
    )


def _to_run_batch(rows: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    columns |= {"key": rows["key"], "position": rows["position"]}
    arrays = [
        columns.get(field.name, pa.nulls(len(rows), field.type))
        for field in _RUN_SCHEMA
    ]
    return pa.record_batch(arrays, schema=_RUN_SCHEMA)


def _finalize_runs(heads: pa.RecordBatch, at_edge: bool) -> pa.RecordBatch:
    digests = [
        hashlib.sha256(content).hexdigest() for content in heads["content"].to_pylist()
    ]
    extra_cols = {"content": heads["content"]} if at_edge else {}
    sha256 = pa.array(digests, pa.string())
    return _to_run_batch(
        heads, run=heads["position"], size=heads["size"], sha256=sha256, **extra_cols
    )


def _compare_adjacent_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Assign sorted rows to runs by comparing each row's full content with the previous row's.

    Runs with a batch's last range key may continue, so their heads and running sizes are carried
    over to the next batch. Runs with a partition's first or last range key retain their content.
    """
    carryover, is_first_key = [], True
    for batch in rebatch_by_size(batches, "content", _BATCH_BYTES):
        sized_batch = batch.append_column(
            "size", pa.array(np.ones(len(batch), np.int64))
        )
        rows = pa.concat_batches([*carryover, sized_batch])
        is_new_key = _changes(rows["start"]) | _changes(rows["digest"])
        is_head = is_new_key | _changes(rows["content"])
        head_indices = np.flatnonzero(is_head)
        positions = rows["position"].to_numpy()
        run_ids = pa.array(positions[head_indices][np.cumsum(is_head) - 1])
        yield _to_run_batch(rows, run=run_ids).filter(~is_head)

        sizes = pa.array(np.add.reduceat(rows["size"].to_numpy(), head_indices))
        heads = (
            rows.drop_columns("size").take(head_indices).append_column("size", sizes)
        )
        key_starts = np.flatnonzero(is_new_key[head_indices])
        if len(key_starts) > 1:
            yield _finalize_runs(heads[: key_starts[1]], at_edge=is_first_key)
            yield _finalize_runs(heads[key_starts[1] : key_starts[-1]], at_edge=False)
            is_first_key = False
        carryover = [heads[key_starts[-1] :]]
    yield from (_finalize_runs(heads, at_edge=True) for heads in carryover)


def _sort_by_content(rows: DataFrame, keep: KeepStrategy) -> DataFrame:
    """Range-partition and sort so that duplicates are adjacent, with the row to keep first.

    The range key is a text prefix plus a hash of the full text, so the partitioner's sample stays
    small regardless of text length. Appending the id spreads a large duplicate group over many
    partitions. The range key only affects placement; equality is always checked on full content.
    """
    order_fn = {"smallest": asc_nulls_last, "largest": desc_nulls_last}[keep]
    tie_breakers = [order_fn("key.id"), col("key.hash")]
    prefix = substring("content", 1, _RANGE_KEY_PREFIX_BYTES)
    return (
        rows.withColumns({"start": prefix, "digest": xxhash64("content")})
        .repartitionByRange("start", "digest", *tie_breakers)
        .sortWithinPartitions("start", "digest", "content", *tie_breakers)
        .withColumn("position", monotonically_increasing_id())
    )


def _merge_runs_into_groups(runs_df: DataFrame) -> DataFrame:
    """Return each run's group size, digest and ``first`` row, merging runs across partitions."""
    first_row = struct("position", "key").alias("first")
    heads_df = runs_df.where(col("size").isNotNull()).select(
        "run", "size", "sha256", "content", first_row
    )
    merged_df = (
        heads_df.where(col("content").isNotNull())
        .groupBy("sha256", "content")
        .agg(
            collect_list("run").alias("run"),
            F.sum("size").alias("size"),
            F.min("first").alias("first"),
        )
        .withColumn("run", explode("run"))
    )
    return (
        heads_df.where(col("content").isNull()).unionByName(merged_df).drop("content")
    )


def find_exact_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    normalise: Normaliser = text_bytes,
    keep: KeepStrategy = "smallest",
) -> DataFrame:
    """Assign every row to a group of exact duplicates and flag the row to keep.

    The output columns are ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``sha256`` and
    ``key``. Texts are duplicates if ``normalise`` maps them to the same bytes; ``sha256`` is the
    digest of those bytes. Texts are shuffled once, and a task holds only a few in memory
    regardless of group size.

    Null and empty texts form one group, and long texts are compared in full. Exactly one row per
    group is kept, even if rows are identical; a null id is kept only if the group has no other id.
    Other columns are ignored, and empty input returns an empty result. Ids must be integers.
    """
    require_integer_ids(docs, doc_id)
    rows = docs.select(
        document_key(doc_id, text).alias("key"), normalise(text).alias("content")
    )
    sorted_df = _sort_by_content(rows, keep)
    runs_df = materialize(
        sorted_df.mapInArrow(_compare_adjacent_rows, from_arrow_schema(_RUN_SCHEMA))
    )
    return lookup_join(
        runs_df.select("key", "position", "run"),
        _merge_runs_into_groups(runs_df),
        "run",
    ).select(
        col("key.id").alias("doc_id"),
        col("first.key.id").alias("keep_id"),
        col("size").alias("group_size"),
        (col("position") == col("first.position")).alias("kept"),
        "sha256",
        "key",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    normalise: Normaliser = text_bytes,
    keep: KeepStrategy = "smallest",
) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, with all columns unchanged."""
    deduped_df = find_exact_duplicates(docs, doc_id, text, normalise, keep).where(
        "kept"
    )
    return select_documents_by_key(docs, document_key(doc_id, text), deduped_df)
