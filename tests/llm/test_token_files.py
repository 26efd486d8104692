"""Test that token files store the reference tokenizer's IDs in order and support partial reads."""

import io
import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark import TaskContext
from tokenizers import Tokenizer

from shelflife.errors import InputError
from shelflife.llm import queries, token_files
from shelflife.llm.chunks import tokenizer_path
from shelflife.llm.seekable import CorruptTokenFile, TokenFileReader, TokenFileWriter
from shelflife.llm.token_files import read_token_files, write_token_files
from shelflife.operators.frames import create_local_df
from tests.comparison import sort_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, frame, generate_text, read_stored_rows

DOCUMENTS = {doc_id: list(range(doc_id, 2 * doc_id + 1)) for doc_id in range(60)}


@cache
def library_encoder(name=queries.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def stored():
    sink = io.BytesIO()
    writer = TokenFileWriter(sink, id_bytes=2, frame_tokens=100)
    writer.append(pa.array(DOCUMENTS), pa.array(DOCUMENTS.values()))
    writer.finish()
    return bytearray(sink.getvalue())


def read(content, doc_ids=None):
    batches = TokenFileReader(pa.BufferReader(bytes(content))).read(doc_ids)
    return {row["doc_id"]: row["ids"] for batch in batches for row in batch.to_pylist()}


def test_token_file_is_valid_zstandard(stored):
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(stored, read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, "<u2").tolist() == [
        n for ids in DOCUMENTS.values() for n in ids
    ]
    assert read(stored) == DOCUMENTS


def test_corrupt_frame_fails_only_reads_that_access_it(stored):
    stored[20] ^= 1  # Simulate corruption in the first frame.
    assert read(stored, [30, 59, 1000]) == {30: DOCUMENTS[30], 59: DOCUMENTS[59]}
    with pytest.raises(CorruptTokenFile):
        read(stored, [0])


def test_verifies_seek_table_checksums(stored):
    footer_size, directory_entry_size = 9, 12
    stored[-footer_size - directory_entry_size - 1] ^= 1
    with pytest.raises(CorruptTokenFile, match="checksum"):
        read(stored, [59])


@pytest.mark.parametrize("length", [0, 5, -1])
def test_rejects_truncated_file(stored, length):
    with pytest.raises(CorruptTokenFile):
        read(stored[:length])


@pytest.mark.parametrize(
    ("name", "end_id"), [(queries.TOKENIZER_FILE, 2), ("word_bpe_49k.json", 70_000)]
)
def test_edge_case_documents_round_trip_in_order(
    spark, tmp_path, many_partitions, name, end_id
):
    folder = str(tmp_path / "token files")
    docs_df = frame(spark, "documents", EDGE_CASE_DOCUMENTS)
    write_token_files(docs_df, folder, tokenizer_path(name), end_id)
    offsets, doc_ids, token_ids = zip(
        *collect_sorted_rows(read_token_files(spark, folder), "start", "doc_id", "ids")
    )
    encode = library_encoder(name)
    expected = sort_rows(
        (doc_id, [*encode(text), end_id]) for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    )
    assert sort_rows(zip(doc_ids, token_ids)) == expected
    assert list(doc_ids) == [doc_id for doc_id, _ in expected]
    assert list(offsets) == list(accumulate(map(len, token_ids[:-1]), initial=0))
    assert len(list(Path(folder).glob("*.zst"))) > 1


def test_reads_selected_documents_and_ignores_failed_task_attempts(
    spark, tmp_path, many_partitions, monkeypatch
):
    class FailFirstAttemptWriter(TokenFileWriter):
        def finish(self):
            documents = super().finish()
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")
            return documents

    monkeypatch.setattr(token_files, "TokenFileWriter", FailFirstAttemptWriter)
    docs_df = frame(
        spark, "documents", [(n, generate_text(20, n), None) for n in range(100)]
    )
    write_args = (docs_df, str(tmp_path), tokenizer_path(queries.TOKENIZER_FILE), 2)
    write_token_files(*write_args, frame_tokens=200)
    all_rows = collect_sorted_rows(read_token_files(spark, str(tmp_path)))
    assert [doc_id for doc_id, _, _ in all_rows] == list(range(100))
    doc_ids_df = create_local_df(spark, zip([7, 7, 93, 500, None]), "doc_id long")
    selected_rows = collect_sorted_rows(
        read_token_files(spark, str(tmp_path), doc_ids_df)
    )
    assert selected_rows == [all_rows[7], all_rows[93]]
    with pytest.raises(InputError, match="not empty"):
        write_token_files(*write_args)


def test_single_task_writes_multiple_files_and_doc_id_can_span_files(
    spark, tmp_path, settings
):
    settings({"spark.sql.shuffle.partitions": "1"})
    doc_ids = [*[None] * 12, *range(0, 40, 2), *[40] * 30, *range(42, 80, 2)]
    docs_df = frame(
        spark, "documents", [(doc_id, generate_text(20, 1), None) for doc_id in doc_ids]
    )
    tokenizer_file = tokenizer_path(queries.TOKENIZER_FILE)
    write_token_files(docs_df, str(tmp_path), tokenizer_file, 2, file_tokens=400)
    manifest_df = spark.read.parquet(f"{tmp_path}/manifest")
    assert manifest_df.count() > 10 and manifest_df.filter("n_tokens > 400").isEmpty()
    assert {dtype for _, dtype in manifest_df.dtypes} == {"bigint", "string"}

    tokens_per_doc = len(library_encoder()(generate_text(20, 1))) + 1
    expected = [(doc_id, i * tokens_per_doc) for i, doc_id in enumerate(doc_ids)]
    assert (
        collect_sorted_rows(read_token_files(spark, str(tmp_path)), "doc_id", "start")
        == expected
    )
    selected_df = read_token_files(
        spark, str(tmp_path), spark.range(-5, 99).toDF("doc_id")
    )
    assert collect_sorted_rows(selected_df, "doc_id", "start") == expected[12:]


def test_sample_corpus_checksums_match_reference(spark, sample_export):
    expected, offset = [], 0
    for doc_id, text in sorted(
        read_stored_rows(sample_export, "documents", "doc_id", "text")
    ):
        token_ids = np.array([*library_encoder()(text), 2], "<u4")
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert (
        collect_sorted_rows(queries.token_file_round_trip(spark, sample_export))
        == expected
    )
