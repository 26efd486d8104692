"""Tokenise batches of text by encoding only their distinct chunks of roughly one word each.

Byte-level tokenizers pre-tokenise with a regex that has no lookbehind and always starts a new match
at a space before a visible character and after a word's last letter. Splitting a text at these
boundaries therefore yields the same token ids as encoding it whole, and a repeated chunk only needs
to be encoded once per batch.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

from shelflife.errors import InputError
from shelflife.llm.batches import (
    build_binary_array,
    flatten_binary,
    concat_lists_by_group,
    rebatch_by_size,
    slice_by_size,
)

Encoder = Callable[[pa.Array], pa.Array]

ENCODE_BATCH_BYTES = 24 << 20
_OUTPUT_BATCH_BYTES = 1 << 20

# Mask of byte values that never start a UTF-8 whitespace character.
_IS_VISIBLE_LEAD_BYTE = ~np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise InputError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def find_safe_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the byte positions that are guaranteed to start a new pre-tokenizer match.

    A position qualifies if it is a space before a visible character in the same text, or an ASCII
    non-letter that follows a letter. The mask has one extra entry for the end of the data.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    space_indices = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[space_indices] = _IS_VISIBLE_LEAD_BYTE[data[space_indices + 1]]
    is_boundary[offsets - 1] = False
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    return is_boundary


def _deduplicate_chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    data, offsets = flatten_binary(texts)
    is_boundary = find_safe_boundaries(data, offsets)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return build_binary_array(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, offsets
    )


def encode_by_chunk(
    batches: Iterable[pa.RecordBatch],
    encoder: Encoder,
    batch_bytes: int = ENCODE_BATCH_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Encode ``(doc_id, text)`` batches into ``(doc_id, ids)`` batches, preserving row order.

    ``encoder`` receives the distinct chunks in about ``batch_bytes`` of text and returns a list of
    token ids for each chunk.
    """
    for batch in rebatch_by_size(batches, "text", batch_bytes):
        chunks, doc_offsets = _deduplicate_chunks(batch["text"])
        encoded = encoder(chunks.dictionary)
        for row_slice in slice_by_size(
            np.diff(flatten_binary(batch["text"])[1]), _OUTPUT_BATCH_BYTES
        ):
            bounds = doc_offsets[row_slice.start : row_slice.stop + 1]
            chunk_tokens = encoded.take(chunks.indices[bounds[0] : bounds[-1]])
            ids = concat_lists_by_group(chunk_tokens, bounds - bounds[0])
            yield pa.record_batch({"doc_id": batch["doc_id"][row_slice], "ids": ids})
