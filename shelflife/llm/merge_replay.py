"""Vectorised byte-pair encoding (BPE) that applies merges to many words in rank order."""

from __future__ import annotations

import heapq
from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa

from shelflife.llm.batches import flatten_binary, build_list_array

_NO_MERGE_RANK = np.iinfo(np.int32).max


class _PairIndex:
    """An inverted index from the rank of each mergeable pair to the positions where it occurred.

    Stale entries are not removed, so callers must check that the pair is still present.
    """

    def __init__(self) -> None:
        self._positions: dict[int, list[np.ndarray]] = {}
        self._ranks: list[int] = []

    def __bool__(self) -> bool:
        return bool(self._ranks)

    def add(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        mergeable = ranks != _NO_MERGE_RANK
        positions = positions[mergeable]
        ranks = ranks[mergeable]
        if not len(ranks):
            return
        order = ranks.argsort()
        positions, ranks = positions[order], ranks[order]
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, (start, end) in zip(
            ranks[starts].tolist(), pairwise([*starts, len(ranks)])
        ):
            if rank not in self._positions:
                heapq.heappush(self._ranks, rank)
            self._positions.setdefault(rank, []).append(positions[start:end])

    def pop_lowest(self) -> tuple[int, np.ndarray]:
        rank = heapq.heappop(self._ranks)
        return rank, np.concatenate(self._positions.pop(rank))


def _find_run_starts(same_run: np.ndarray) -> np.ndarray:
    """Return the start index of each item's run. ``same_run[i]`` links item ``i + 1`` to ``i``."""
    starts = np.arange(len(same_run) + 1)
    starts[1:][same_run] = 0
    return np.maximum.accumulate(starts)


class MergeTable:
    """A lookup table from token pairs to merged tokens. A token's id is also its merge rank."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        merges.append((np.iinfo(np.int64).max, _NO_MERGE_RANK))
        self._pairs = np.array([pair for pair, _ in merges], np.int64)
        self._merged = np.array([rank for _, rank in merges], np.int32)

    def _rank_of(self, left, right) -> np.ndarray:
        pairs = np.int64(left) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(
            self._pairs[indices] == pairs, self._merged[indices], _NO_MERGE_RANK
        )

    def replay(self, words: pa.Array) -> pa.Array:
        """Encode non-empty words as token ids, as if always merging the lowest-rank, leftmost pair.

        All words share one doubly linked list of tokens. Each merge visits only its indexed
        positions and looks up only the two new pairs created at each of them.
        """
        data, offsets = flatten_binary(words)
        sentinel = len(
            data
        )  # One extra position acts as the node before and after every word.
        token_ids = np.append(self._byte_ids[data], np.int32(_NO_MERGE_RANK))
        positions = np.arange(sentinel + 1, dtype=np.int32)
        next_pos, prev_pos = positions + 1, positions - 1
        next_pos[offsets - 1] = sentinel
        prev_pos[offsets] = sentinel
        byte_pair_ranks = self._rank_of(self._byte_ids[:, None], self._byte_ids)
        pair_rank = np.full(sentinel + 1, _NO_MERGE_RANK, np.int32)
        pair_rank[:-2] = byte_pair_ranks[data[:-1], data[1:]]
        pair_rank[offsets - 1] = _NO_MERGE_RANK
        index = _PairIndex()
        index.add(positions, pair_rank)

        while index:
            rank, candidates = index.pop_lowest()
            candidates = np.sort(candidates[pair_rank[candidates] == rank])
            if not len(candidates):
                continue
            # When pairs overlap, as in "aaaa", merge every other one.
            overlap_starts = _find_run_starts(
                next_pos[candidates[:-1]] == candidates[1:]
            )
            merge_pos = candidates[
                (np.arange(len(candidates)) - overlap_starts) % 2 == 0
            ]
            before = prev_pos[merge_pos]
            after = next_pos[next_pos[merge_pos]]
            follows_merge = np.append(False, after[:-1] == merge_pos[1:])
            before[follows_merge] = merge_pos[:-1][follows_merge[1:]]
            left_rank = self._rank_of(
                np.where(follows_merge, rank, token_ids[before]), rank
            )
            right_rank = self._rank_of(rank, token_ids[after])

            # If a merge creates a higher-priority pair, defer the remaining merges in that word.
            preempts = np.minimum(left_rank, right_rank) < rank
            if preempts.any():
                word_ids = offsets.searchsorted(merge_pos, "right")
                prior_count = np.cumsum(preempts) - preempts
                ready = (
                    prior_count
                    == prior_count[_find_run_starts(word_ids[:-1] == word_ids[1:])]
                )
                merge_pos = merge_pos[ready]
                before = before[ready]
                after = after[ready]
                left_rank = left_rank[ready]
                right_rank = right_rank[ready]
                index.add(candidates, pair_rank[candidates])

            removed_pos = next_pos[merge_pos]
            token_ids[removed_pos] = pair_rank[removed_pos] = _NO_MERGE_RANK
            token_ids[merge_pos], next_pos[merge_pos], prev_pos[after] = (
                rank,
                after,
                merge_pos,
            )
            pair_rank[merge_pos] = right_rank
            pair_rank[before] = left_rank
            index.add(
                np.concatenate([merge_pos, before]),
                np.concatenate([right_rank, left_rank]),
            )

        remaining_pos = np.flatnonzero(token_ids != _NO_MERGE_RANK)
        return build_list_array(
            token_ids[remaining_pos], remaining_pos.searchsorted(offsets)
        )
