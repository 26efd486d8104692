"""Byte-level BPE encoding (by replaying merges) and decoding."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator, Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from shelflife.errors import InputError
from shelflife.llm.batches import (
    build_binary_array,
    decoded,
    flatten_binary,
    concat_lists_by_group,
    build_list_array,
    lengths_to_offsets,
    slice_by_size,
)
from shelflife.llm.chunks import ENCODE_BATCH_BYTES, encode_by_chunk
from shelflife.llm.documents import text_bytes
from shelflife.llm.merge_replay import MergeTable

# Pre-tokenizer regex that goes with the rank files. Merges never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CHAR_CLASS_PATTERN = r"\\p\{.\}|\\s"
_SINGLE_WORD_PATTERN = r"\A ?\p{L}+\z"

_ENCODED_SCHEMA = "doc_id long, ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, decoded binary"
_DECODE_BATCH_TOKENS = 1 << 19


def word_pattern() -> re.Pattern[str]:
    """Compile ``SPLIT_PATTERN`` with its letter, digit and whitespace classes expanded to ranges.

    The ranges come from ``tokenizers``, whose character classes match tiktoken's. Python's own
    tables use a different Unicode version and would split recently added scripts differently.
    """
    # There are no letters or digits beyond the first four Unicode planes.
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x40000)]))
    ranges = {}
    for char_class in set(re.findall(_CHAR_CLASS_PATTERN, SPLIT_PATTERN)):
        runs = Split(Regex(f"{char_class}+"), "removed", invert=True).pre_tokenize_str(
            characters
        )
        ranges[char_class] = "".join(f"{run[0]}-{run[-1]}" for run, _ in runs)

    def expand_char_class(match: re.Match[str]) -> str:
        members = re.sub(
            _CHAR_CLASS_PATTERN, lambda m: ranges[m[0]], match[0].strip("[]")
        )
        return f"[{members}]"

    pattern = SPLIT_PATTERN.replace(r"\S", r"[^\s]")
    return re.compile(
        re.sub(rf"\[.*?\]|{_CHAR_CLASS_PATTERN}", expand_char_class, pattern)
    )


def split_words(texts: pa.Array, pattern: re.Pattern[str]) -> pa.Array:
    """Split each text into :func:`word_pattern` matches. Single words pass through unchanged."""
    is_single_word = pc.match_substring_regex(
        texts.cast(pa.string(), safe=False), _SINGLE_WORD_PATTERN
    )
    is_single_word = is_single_word.to_numpy(zero_copy_only=False)
    matches = list(map(pattern.findall, decoded(texts.filter(~is_single_word))))
    singleton_lists = build_list_array(texts, np.arange(len(texts) + 1))
    word_lists = pa.concat_arrays(
        [singleton_lists, pa.array(matches, singleton_lists.type)]
    )
    return word_lists.take(
        np.where(
            is_single_word,
            np.arange(len(texts)),
            len(texts) - 1 + np.cumsum(~is_single_word),
        )
    )


class Vocabulary:
    """BPE token and merge tables. Their size depends only on the rank file, not on the corpus."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: re.Pattern[str]) -> None:
        self._pattern = pattern
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.binary(),
        )
        self._merges = MergeTable(ranks)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text to token ids, applying the merges once per distinct word."""
        word_lists = split_words(texts, self._pattern)
        words = word_lists.flatten().dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return concat_lists_by_group(ids, word_lists.offsets.to_numpy())

    def _encode_words(self, words: pa.Array) -> pa.Array:
        # An in-vocabulary word maps to a single token, even if no merge sequence produces it.
        vocab_size = len(self._tokens)
        token_ids = pc.index_in(words, self._tokens).fill_null(-1).to_numpy()
        singleton_lists = build_list_array(
            np.arange(vocab_size, dtype=np.int32), np.arange(vocab_size + 1)
        )
        id_lists = pa.concat_arrays(
            [singleton_lists, self._merges.replay(words.filter(token_ids < 0))]
        )
        return id_lists.take(
            np.where(
                token_ids < 0, vocab_size - 1 + np.cumsum(token_ids < 0), token_ids
            )
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        masked_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        data, offsets = flatten_binary(
            self._tokens.take(masked_ids).fill_null("\ufffd".encode())
        )
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        return build_binary_array(data, offsets[lengths_to_offsets(lengths)])


def read_vocabulary(path: str) -> Vocabulary:
    """Read a rank file, in which each line holds a base64-encoded token and its rank."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise InputError(f"{path} is no byte-level vocabulary: it lacks single bytes")
    return Vocabulary(ranks, word_pattern())


def _decode_batches(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
        for row_slice in slice_by_size(lengths, _DECODE_BATCH_TOKENS):
            yield batch[row_slice].append_column(
                "decoded", vocabulary.decode(batch["ids"][row_slice])
            )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    id_col: str = "doc_id",
    text_col: str = "text",
    batch_bytes: int = ENCODE_BATCH_BYTES,
    with_decoded: bool = False,
) -> DataFrame:
    """Encode each row to ``doc_id`` and token ``ids``. Adds no special tokens and needs no shuffle.

    Each task applies the merges to the distinct words in about ``batch_bytes`` of text at a time.
    This setting bounds memory use and never affects the ids; longer texts are not split across
    batches. ``with_decoded`` also applies :func:`decode` to the ids in the same pass.

    Null or empty text yields no ids. Duplicate rows and null document ids are preserved, other
    columns are ignored, and empty input gives an empty result. Invalid UTF-8 is read as U+FFFD.
    """
    input_df = docs.select(
        col(id_col).cast("long").alias("doc_id"), text_bytes(text_col).alias("text")
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = encode_by_chunk(batches, vocabulary.encode, batch_bytes)
        return _decode_batches(vocabulary, encoded) if with_decoded else encoded

    return input_df.mapInArrow(
        encode_batches, _DECODED_SCHEMA if with_decoded else _ENCODED_SCHEMA
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the ``decoded`` bytes for each row of ``encoded_df``.

    The output is binary because a slice of ids may end in the middle of a character. A null list
    decodes to empty bytes, and a null or unknown id decodes to U+FFFD.
    """
    input_df = encoded_df.select(
        col("doc_id").cast("long"), col("ids").cast("array<int>")
    )
    return input_df.mapInArrow(partial(_decode_batches, vocabulary), _DECODED_SCHEMA)
