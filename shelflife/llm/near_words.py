"""Find all word pairs at edit distance 1, using Gram matrices of character counts.

An insertion or deletion moves a word's character-count vector by a squared distance of 1, and a
substitution by 2. Words of two adjacent lengths therefore form a block, one matrix product gives
all pairwise distances, and only candidate pairs within 2 are compared character by character.

The cost of the product is quadratic in block size, so oversized blocks are bisected by edit
position. Words that differ in one half must match in the other, which splits them into many small
blocks without losing any pair. This repeats until a block is small or covers one edit position.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64

from shelflife.llm.batches import (
    lengths_to_offsets,
    positions_within_runs,
    slice_by_size,
)
from shelflife.llm.characters import to_code_points
from shelflife.operators.frames import explode_records, union_all
from shelflife.operators.joins import lookup_join
from shelflife.session import materialize

MAX_SQUARED_DISTANCE = 2
# Rows per matrix product, and characters per comparison batch.
_TILE_ROWS = 128
_COMPARE_BATCH_CHARS = 1 << 20


class _BlockedWords:
    """A batch of complete blocks, with each block's rows stored contiguously."""

    def __init__(self, rows: pa.RecordBatch) -> None:
        self.counted_words = rows.select(["word", "n"])
        self.block, self.length, self.low, self.high = (
            rows[name].to_numpy() for name in ("block", "length", "low", "high")
        )
        self.sizes = pc.utf8_length(rows["word"]).to_numpy()
        self.offsets = lengths_to_offsets(self.sizes)
        self.points = to_code_points("".join(rows["word"].to_pylist()))

    def _letter_counts(self, start: int, end: int) -> np.ndarray:
        code_points = self.points[self.offsets[start] : self.offsets[end]]
        alphabet, char_indices = np.unique(code_points, return_inverse=True)
        shape = end - start, len(alphabet)
        flat_indices = (
            np.repeat(np.arange(shape[0]) * shape[1], self.sizes[start:end])
            + char_indices
        )
        return (
            np.bincount(flat_indices, minlength=shape[0] * shape[1])
            .reshape(shape)
            .astype(float)
        )

    def close_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate row pairs that share a block and have close character counts, per tile."""
        block_ends = np.append(
            np.flatnonzero(self.block[1:] != self.block[:-1]) + 1, len(self.block)
        )
        for start in range(0, len(self.block), _TILE_ROWS):
            tile_end = min(start + _TILE_ROWS, len(self.block))
            block_end = block_ends[block_ends.searchsorted(tile_end)]
            counts = self._letter_counts(start, block_end)
            sq_norms = np.einsum("ij,ij->i", counts, counts)
            sq_distances = (
                sq_norms[: tile_end - start, None]
                + sq_norms
                - 2 * counts[: tile_end - start] @ counts.T
            )
            left, right = (
                rows + start
                for rows in np.nonzero(sq_distances <= MAX_SQUARED_DISTANCE)
            )
            is_candidate = (left < right) & (self.block[left] == self.block[right])
            yield left[is_candidate], right[is_candidate]

    def _agreement(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray, step: int
    ):
        """Count consecutive matching characters from each pair of offsets, up to ``limit``."""
        positions = positions_within_runs(limit)
        left_chars, right_chars = (
            self.points[np.repeat(start, limit) + step * positions]
            for start in (left, right)
        )
        mismatches = np.flatnonzero(left_chars != right_chars)
        match_lengths = limit.astype(np.int64)
        pair_indices = lengths_to_offsets(limit).searchsorted(mismatches, "right") - 1
        np.minimum.at(match_lengths, pair_indices, positions[mismatches])
        return match_lengths

    def one_edit_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of pairs that differ by exactly one edit within their block's position range."""
        min_len = np.minimum(self.sizes[left], self.sizes[right])
        max_len = np.maximum(self.sizes[left], self.sizes[right])
        prefix_len = self._agreement(
            self.offsets[left], self.offsets[right], min_len, 1
        )
        suffix_len = self._agreement(
            self.offsets[left + 1] - 1, self.offsets[right + 1] - 1, min_len, -1
        )
        is_match = (prefix_len < max_len) & (prefix_len + suffix_len >= max_len - 1)
        # The first mismatch assigns each pair to one block, even if a doubled letter fits several.
        edit_position = np.minimum(prefix_len, min_len - 1)
        for row in (left, right):
            is_match &= (self.length[row] == min_len) & (self.low[row] <= edit_position)
            is_match &= edit_position < self.high[row]
        return is_match


def _rebatch_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no block is split across batches."""
    pending = []
    for batch in filter(len, batches):
        blocks = batch["block"].to_numpy()
        if last_block_start := blocks.searchsorted(blocks[-1]):
            yield pa.concat_batches([*pending, batch[:last_block_start]])
            pending = []
        pending.append(batch[last_block_start:])
    if pending:
        yield pa.concat_batches(pending)


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for blocked_words in map(_BlockedWords, _rebatch_by_block(batches)):
        matches = [np.empty((2, 0), np.int64)]
        for left, right in blocked_words.close_pairs():
            for chunk in slice_by_size(blocked_words.sizes[left], _COMPARE_BATCH_CHARS):
                pairs = np.stack([left[chunk], right[chunk]])
                matches.append(pairs[:, blocked_words.one_edit_apart(*pairs)])
        left_words, right_words = map(
            blocked_words.counted_words.take, np.hstack(matches)
        )
        yield pa.record_batch(
            [*left_words.columns, *right_words.columns],
            ["word", "n", "other", "other_n"],
        )


def _add_blocking_key(members: DataFrame) -> DataFrame:
    """Add ``block``, a hash of the length, the range [``low``, ``high``) and the text outside it."""
    affixes = expr("left(word, low)"), expr("right(word, length - high)")
    return members.withColumn("block", xxhash64("length", "low", "high", *affixes))


def _bisect_blocks(members: DataFrame) -> DataFrame:
    low = col("low")
    middle = expr("int((low + high) div 2)")
    high = col("high")
    halves = explode_records(
        [{"low": low, "high": middle}, {"low": middle, "high": high}]
    )
    return _add_blocking_key(members.select("word", "n", "length", halves))


def find_near_word_pairs(words: DataFrame, max_block_size: int = 1024) -> DataFrame:
    """Return each pair of words that differ by one inserted, deleted or substituted code point, once.

    ``words`` has one row per ``word`` with its count ``n``, and is read several times. The output
    adds ``other`` and ``other_n``. Null and empty words have no pairs, and words may be any length.
    Blocks with more than ``max_block_size`` words are bisected; this never affects the result.
    """
    word_length = F.length("word")
    # Each word is blocked with words of the same length, and with words one character shorter.
    ranges = explode_records(
        {"length": length, "low": 0, "high": length}
        for length in (word_length, word_length - 1)
    )
    members = _add_blocking_key(words.select("word", "n", ranges).filter("length > 0"))
    finalized = []
    while True:
        block_sizes = members.filter("high - low > 1").groupBy("block").count()
        oversized = materialize(
            block_sizes.filter(col("count") > max_block_size).select("block")
        )
        if oversized.isEmpty():
            break
        finalized.append(lookup_join(members, oversized, "block", "left_anti"))
        members = materialize(
            _bisect_blocks(lookup_join(members, oversized, "block", "left_semi"))
        )
    blocks = (
        union_all([*finalized, members])
        .repartition("block")
        .sortWithinPartitions("block")
    )
    return blocks.mapInArrow(
        _verify_candidate_pairs, "word string, n long, other string, other_n long"
    )
