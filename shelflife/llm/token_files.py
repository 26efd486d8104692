"""Write and read a tokenized training corpus as token files, with file I/O on the executors.

A folder contains size-bounded :mod:`~shelflife.llm.seekable` files, each covering a range of
document ids, and a Parquet manifest that lists them. Each task attempt writes to unique file names
and Spark commits the manifest rows of only one attempt, so orphaned files from a lost executor are
never read.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    make_valid_utf8,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from shelflife.errors import InputError
from shelflife.llm.batches import (
    build_binary_array,
    decoded,
    flatten_binary,
    flatten_lists,
    build_list_array,
    lengths_to_offsets,
    rebatch_by_size,
    slice_by_size,
)
from shelflife.llm.chunks import encode_by_chunk, find_safe_boundaries
from shelflife.llm.documents import require_integer_ids, text_bytes
from shelflife.llm.seekable import TokenFileReader, TokenFileWriter
from shelflife.operators.frames import union_all
from shelflife.operators.scans import OrderedScan
from shelflife.sources import files

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        **dict.fromkeys(("part", "n_tokens", "first_id", "last_id"), pa.int64()),
    }
)
# Cost in tokens of a document's directory entry, so files of short texts also reach the size limit.
_ENTRY_OVERHEAD_TOKENS = 16
_STRING_BYTES = 2 << 10
_TOKENIZER_BATCH_BYTES = 256 << 10


def _supports_chunked_encoding(config: dict) -> bool:
    """Check for plain byte-level BPE, where chunked and whole-text encoding give the same ids."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(token["special"] for token in config["added_tokens"])
    )


class _HuggingFaceTokenizer:
    """Serializable wrapper around a ``tokenizers`` tokenizer, for use in Spark tasks."""

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        self._by_chunk = _supports_chunked_encoding(json.loads(tokenizer_json))
        vocabulary = Tokenizer.from_str(tokenizer_json).get_vocab()
        self.highest_id = max(vocabulary.values())
        # Byte-level tokens use one character per byte, so string length equals byte length.
        self._token_bytes = np.zeros(self.highest_id + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Tokenize batches of ``doc_id`` and ``text`` into batches of ``doc_id`` and ``ids``."""
        os.environ.setdefault(
            "TOKENIZERS_PARALLELISM", "false"
        )  # Each Spark task has one core.
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode_texts(texts: pa.Array) -> pa.Array:
            encodings = tokenizer.encode_batch_fast(
                list(decoded(texts)), add_special_tokens=False
            )
            return pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.int32())
            )

        def encode_chunks(chunks: pa.Array) -> pa.Array:
            # The tokenizer has per-string overhead, so concatenate chunks at safe boundaries and
            # split the output back into chunks using the token byte lengths.
            data, offsets = flatten_binary(chunks)
            is_string_start = np.diff(offsets // _STRING_BYTES, prepend=-1) > 0
            string_offsets = offsets[
                is_string_start | ~find_safe_boundaries(data, offsets)[offsets]
            ]
            strings = build_binary_array(data, string_offsets)
            batch_slices = slice_by_size(
                np.diff(string_offsets), _TOKENIZER_BATCH_BYTES
            )
            id_arrays = [
                encode_texts(strings[batch_slice]).flatten()
                for batch_slice in batch_slices
            ]
            token_ids = pa.chunked_array(id_arrays, pa.int32()).to_numpy()
            return build_list_array(
                token_ids,
                lengths_to_offsets(self._token_bytes[token_ids]).searchsorted(offsets),
            )

        if self._by_chunk:
            return encode_by_chunk(batches, encode_chunks)
        return (
            pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": encode_texts(batch["text"])}
            )
            for batch in rebatch_by_size(batches, "text", _TOKENIZER_BATCH_BYTES)
        )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a fully qualified Hadoop path."""
    if uri.startswith("file:"):
        return LocalFileSystem(), uri.removeprefix("file:")
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _assign_file_numbers(
    batches: Iterator[pa.RecordBatch], file_tokens: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches of encoded documents at file boundaries and yield ``(file_number, batch)``."""
    total_tokens = 0
    for batch in batches:
        offsets = total_tokens + lengths_to_offsets(
            batch["ids"].value_lengths().to_numpy() + _ENTRY_OVERHEAD_TOKENS
        )
        file_numbers, start_rows = np.unique(
            offsets[:-1] // file_tokens, return_index=True
        )
        for file_number, start, end in zip(
            file_numbers, start_rows, [*start_rows[1:], len(batch)]
        ):
            yield int(file_number), batch[start:end]
        total_tokens = offsets[-1]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    doc_id: str = "doc_id",
    text: str = "text",
    frame_tokens: int = 32_768,
    file_tokens: int = 1 << 26,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    ``folder`` must be new or empty, and on storage shared by the executors. Each frame holds whole
    documents totalling about ``frame_tokens`` tokens; smaller frames make point lookups cheaper but
    compress less well. Files roll over after about ``file_tokens`` tokens, which bounds writer and
    reader memory. Special token strings inside a text are encoded as ordinary text.

    Null or empty text is stored as just ``end_id``, and long texts are not truncated. All rows are
    written, including duplicates. Null ids sort first, and equal ids are ordered by a hash of the
    text. Other columns are ignored. Empty input produces an empty manifest. Ids must be integers.
    """
    require_integer_ids(docs, doc_id)
    spark = docs.sparkSession
    if not 0 <= end_id < 1 << 31:
        raise InputError(f"{end_id} cannot be a token id")
    if files.list_names(spark, folder):
        raise InputError(
            f"{folder} is not empty; token files need a folder of their own"
        )
    tokenizer = _HuggingFaceTokenizer(Path(tokenizer_file).read_text("utf-8"))
    id_bytes = 2 if max(tokenizer.highest_id, end_id) < 1 << 16 else 4
    files.create_folder(spark, folder)
    folder = files.qualify_path(spark, folder)

    def write_file(part: int, batches: Iterator[pa.RecordBatch]) -> pa.RecordBatch:
        file_name = f"tokens-{part:012x}-{uuid.uuid4().hex}.zst"
        fs, path = _resolve_filesystem(f"{folder}/{file_name}")
        with fs.open_output_stream(path, compression=None) as sink:
            writer = TokenFileWriter(sink, id_bytes, frame_tokens)
            for batch in batches:
                token_ids, offsets = flatten_lists(batch["ids"])
                ids_with_eos = np.insert(token_ids, offsets[1:], end_id)
                writer.append(
                    batch["doc_id"],
                    build_list_array(ids_with_eos, offsets + np.arange(len(offsets))),
                )
            doc_entries = writer.finish()
        non_null_ids = doc_entries["doc_id"][~doc_entries["id_is_null"]]
        id_range = non_null_ids[[0, -1]].tolist() if len(non_null_ids) else [None, None]
        manifest_row = (file_name, part, int(doc_entries["tokens"].sum()), *id_range)
        return pa.record_batch(
            [[value] for value in manifest_row], schema=_MANIFEST_SCHEMA
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        numbered_batches = _assign_file_numbers(
            tokenizer.encode(chain([first_batch], batches)), file_tokens
        )
        for file_number, file_batches in groupby(numbered_batches, itemgetter(0)):
            part = (TaskContext.get().partitionId() << 28) + file_number
            yield write_file(part, map(itemgetter(1), file_batches))

    text_col = text_bytes(make_valid_utf8(text)).alias("text")
    input_df = docs.select(col(doc_id).cast("long").alias("doc_id"), text_col)
    sort_keys = [col("doc_id"), xxhash64("text")]
    sorted_df = input_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_df.mapInArrow(
        write_partition, from_arrow_schema(_MANIFEST_SCHEMA)
    ).write.parquet(f"{folder}/manifest")


def _pack_token_ids(batch: pa.RecordBatch) -> pa.RecordBatch:
    token_ids, offsets = flatten_lists(batch["ids"])
    packed_ids = build_binary_array(token_ids.astype("<u4").view(np.uint8), 4 * offsets)
    return batch.drop_columns("ids").append_column("ids", packed_ids)


def _group_requested_ids_by_file(manifest: DataFrame, wanted: DataFrame) -> DataFrame:
    """Group requested document ids into size-bounded ``ids`` arrays by the ``part`` covering them.

    An id can be in the last file whose ``first_id`` is smaller, or in any file that starts with it.
    """
    requested_ids = wanted.select(col("doc_id").cast("long")).dropna().distinct()
    file_starts = manifest.selectExpr(
        "first_id AS doc_id", "struct(part, last_id) AS file"
    ).dropna()
    events = union_all([requested_ids, file_starts]).withColumn(
        "order", struct("doc_id", "file")
    )
    range_matches = (
        OrderedScan.over(events, "order")
        .with_earlier("open", F.max, col("file"))
        .with_running_total("rank", lit(1))
        .rows.where("file IS NULL AND doc_id <= open.last_id")
        .select("doc_id", "open.part", shiftright("rank", 20).alias("list"))
    )
    matches = union_all(
        [
            range_matches,
            file_starts.join(requested_ids, "doc_id").select("doc_id", "file.part"),
        ]
    )
    return matches.groupBy("part", "list").agg(collect_list("doc_id").alias("ids"))


def read_token_files(
    spark: SparkSession,
    folder: str,
    wanted: DataFrame | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read token files as one row per document, with ``doc_id``, ``start`` and ``ids``.

    ``start`` is the total number of tokens in all preceding documents. If ``wanted``, a DataFrame
    with a ``doc_id`` column, is given, only the files and frames containing those documents are
    read, and unknown ids are ignored. A corrupt frame fails the read. If ``packed`` is true,
    ``ids`` is a binary column of little-endian 32-bit integers instead of an array.
    """
    folder = files.qualify_path(spark, folder)
    manifest = spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).parquet(
        f"{folder}/manifest"
    )
    # The unpartitioned window is cheap because the manifest has one small row per file.
    start = F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens")
    read_requests = manifest.select("part", "file", start.alias("start"))
    if wanted is not None:
        read_requests = read_requests.join(
            _group_requested_ids_by_file(manifest, wanted), "part"
        )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for request in chain.from_iterable(
            batch.to_struct_array() for batch in batches
        ):
            fs, path = _resolve_filesystem(f"{folder}/{request['file']}")
            requested_ids = (
                request["ids"].values.to_numpy() if "ids" in request else None
            )
            with fs.open_input_file(path) as source:
                frame_batches = TokenFileReader(source).read(
                    requested_ids, request["start"].as_py()
                )
                yield from (
                    map(_pack_token_ids, frame_batches) if packed else frame_batches
                )

    partitioned_requests = read_requests.repartition(max(1, manifest.count()))
    schema = f"doc_id long, start long, ids {'binary' if packed else 'array<int>'}"
    return partitioned_requests.mapInArrow(read_files, schema)
