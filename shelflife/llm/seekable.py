"""Token file format: documents in independent zstandard frames, indexed by a trailing seek table.

The file follows the zstandard seekable format. All numbers are little-endian::

    frames       token ids of whole documents, two or four bytes each
    directory    skippable frame: bytes per token id, then each document's id and length, compressed
    seek table   skippable frame: compressed size, uncompressed size and checksum (low 32 bits of
                 XXH64) of each preceding frame, then the frame count, flag byte and magic number

Any zstandard tool can decompress the whole file to the raw token ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from shelflife.llm.batches import (
    flatten_lists,
    build_list_array,
    lengths_to_offsets,
    slice_by_size,
)

# Seekable format constants and layouts. The directory uses an unassigned skippable magic number.
_DIRECTORY_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_SKIPPABLE_HEADER_DTYPE = np.dtype([("magic", "<u4"), ("size", "<u4")])
_FOOTER_DTYPE = np.dtype([("frames", "<u4"), ("flags", "u1"), ("magic", "<u4")])
_FRAME_ENTRY_DTYPE = np.dtype(
    [("stored", "<u4"), ("plain", "<u4"), ("checksum", "<u4")]
)
_DOCUMENT_ENTRY_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("id_is_null", "?"), ("tokens", "<u4")]
)


class CorruptTokenFile(OSError):
    """Raised when a token file is truncated or a frame fails checksum validation."""


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return np.array((magic, len(payload)), _SKIPPABLE_HEADER_DTYPE).tobytes() + payload


class TokenFileWriter:
    """Appends documents to an output stream, which does not need to be seekable."""

    def __init__(self, sink: BinaryIO, id_bytes: int, frame_tokens: int) -> None:
        self._sink = sink
        self._id_bytes = id_bytes
        self._frame_tokens = frame_tokens
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._frames: list[tuple[int, int, int]] = []
        self._documents = [np.empty(0, _DOCUMENT_ENTRY_DTYPE)]

    def _write_frame(self, compressed: bytes, uncompressed: bytes) -> None:
        self._sink.write(compressed)
        self._frames.append(
            (len(compressed), len(uncompressed), _checksum(uncompressed))
        )

    def append(self, doc_ids: pa.Array, token_lists: pa.Array) -> None:
        """Append documents. Each must contain at least one token."""
        token_ids, offsets = flatten_lists(token_lists)
        token_ids = token_ids.astype(f"<u{self._id_bytes}")
        documents = np.empty(len(token_lists), _DOCUMENT_ENTRY_DTYPE)
        documents["doc_id"] = doc_ids.fill_null(0)
        documents["id_is_null"] = doc_ids.is_null()
        documents["tokens"] = np.diff(offsets)
        self._documents.append(documents)
        for doc_slice in slice_by_size(documents["tokens"], self._frame_tokens):
            uncompressed = token_ids[
                offsets[doc_slice.start] : offsets[doc_slice.stop]
            ].tobytes()
            self._write_frame(self._compressor.compress(uncompressed), uncompressed)

    def finish(self) -> np.ndarray:
        """Write the directory and the seek table, and return the directory."""
        documents = np.concatenate(self._documents)
        directory = self._compressor.compress(
            bytes([self._id_bytes]) + documents.tobytes()
        )
        self._write_frame(_build_skippable_frame(_DIRECTORY_MAGIC, directory), b"")
        entries = np.array(self._frames, _FRAME_ENTRY_DTYPE).tobytes()
        footer = np.array(
            (len(self._frames), _CHECKSUM_FLAG, _FOOTER_MAGIC), _FOOTER_DTYPE
        ).tobytes()
        self._sink.write(_build_skippable_frame(_SEEK_TABLE_MAGIC, entries + footer))
        return documents


class TokenFileReader:
    """Loads the seek table and directory on open, then reads data frames on demand."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = source.size() - _FOOTER_DTYPE.itemsize
        footer = np.frombuffer(
            self._bytes_at(table_end, _FOOTER_DTYPE.itemsize), _FOOTER_DTYPE
        )
        num_frames, flags, magic = footer.item()
        if (flags, magic) != (_CHECKSUM_FLAG, _FOOTER_MAGIC):
            raise CorruptTokenFile("the file does not end in a seek table")
        table_bytes = num_frames * _FRAME_ENTRY_DTYPE.itemsize
        self._frames = np.frombuffer(
            self._bytes_at(table_end - table_bytes, table_bytes), _FRAME_ENTRY_DTYPE
        )
        self._frame_offsets = lengths_to_offsets(self._frames["stored"])
        directory = self._decompress(
            self._stored_frame(num_frames - 1)[_SKIPPABLE_HEADER_DTYPE.itemsize :]
        )
        self._id_bytes = directory[0]
        self._documents = np.frombuffer(directory, _DOCUMENT_ENTRY_DTYPE, offset=1)

    def _bytes_at(self, offset: int, length: int) -> bytes:
        if not 0 <= offset <= self._source.size() - length:
            raise CorruptTokenFile("the file is cut short")
        return self._source.read_at(length, offset)

    def _stored_frame(self, frame_idx: int) -> bytes:
        return self._bytes_at(
            int(self._frame_offsets[frame_idx]), int(self._frames["stored"][frame_idx])
        )

    def _decompress(self, compressed: bytes) -> bytes:
        try:
            return self._decompressor.decompress(compressed)
        except zstandard.ZstdError as error:
            raise CorruptTokenFile(str(error)) from error

    def _ids_of(self, frame_idx: int) -> np.ndarray:
        uncompressed = self._decompress(self._stored_frame(frame_idx))
        if _checksum(uncompressed) != self._frames["checksum"][frame_idx]:
            raise CorruptTokenFile(f"frame {frame_idx} does not match its checksum")
        return np.frombuffer(uncompressed, f"<u{self._id_bytes}").astype(np.int32)

    def read(
        self, requested_ids: np.ndarray | None = None, start: int = 0
    ) -> Iterator[pa.RecordBatch]:
        """Yield one batch of ``doc_id``, ``start`` and ``ids`` for each frame read.

        Reads the documents in ``requested_ids``, or all documents if it is None. The ``start``
        argument is the total number of tokens in the preceding files.
        """
        doc_ids = self._documents["doc_id"]
        id_is_null = self._documents["id_is_null"]
        is_selected = np.ones(len(doc_ids), bool)
        if requested_ids is not None:
            is_selected = np.isin(doc_ids, requested_ids) & ~id_is_null
        offsets = lengths_to_offsets(self._documents["tokens"])
        frame_doc_offsets = offsets.searchsorted(
            lengths_to_offsets(self._frames["plain"]) // self._id_bytes
        )
        for frame_idx in np.unique(
            frame_doc_offsets.searchsorted(np.flatnonzero(is_selected), "right") - 1
        ):
            doc_slice = slice(
                frame_doc_offsets[frame_idx], frame_doc_offsets[frame_idx + 1]
            )
            token_offsets = offsets[doc_slice.start : doc_slice.stop + 1]
            columns = {
                "doc_id": pa.array(
                    doc_ids[doc_slice].copy(), mask=id_is_null[doc_slice].copy()
                ),
                "start": start + token_offsets[:-1],
                "ids": build_list_array(
                    self._ids_of(frame_idx), token_offsets - token_offsets[0]
                ),
            }
            yield pa.record_batch(columns).filter(is_selected[doc_slice])
