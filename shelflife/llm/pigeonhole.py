"""Hamming-distance similarity join on 64-bit fingerprints via the generalised pigeonhole principle.

Split the bits into m partitions and assign each a threshold of at least -1, so that the thresholds
sum to d - m + 1. Two fingerprints within distance d are then within the threshold in at least one
partition (Qin et al., 2018). Any such allocation finds every matching pair, so each fingerprint
uses the allocation with the lowest estimated cost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate, combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from shelflife.errors import InputError
from shelflife.llm.batches import flatten_lists, positions_within_runs, slice_by_size
from shelflife.llm.components import EDGE_SCHEMA, spanning_edges
from shelflife.operators.frames import create_local_df, collect_scalar
from shelflife.operators.joins import lookup_join
from shelflife.session import materialize

FINGERPRINT_BITS = 64
# Candidate counts are estimated from exact histograms over segments of this many bits.
_SEGMENT_BITS = 11
# A probe is a shuffled row, which costs about as much as verifying this many candidates.
_PROBE_COST = 64
_MAX_FLIP_MASKS = 2_000_000
_PAIR_BATCH_SIZE = 1 << 20


def _to_bit_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy()[:, None] >> np.arange(FINGERPRINT_BITS) & 1


def _pack_bits(bits: np.ndarray, positions: list[int]) -> np.ndarray:
    return bits[:, positions] @ (1 << np.arange(len(positions)))


def _split_into_segments(partition: list[int]) -> list[list[int]]:
    return [
        partition[i : i + _SEGMENT_BITS]
        for i in range(0, len(partition), _SEGMENT_BITS)
    ]


def _sum_over_batches(
    fingerprints: DataFrame,
    batch_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``batch_fn`` to each batch's bit matrix and sum the resulting arrays of ``shape``."""

    def partial_sum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (batch_fn(_to_bit_matrix(batch)) for batch in batches),
            np.zeros(shape, np.int64),
        )
        indices = np.flatnonzero(total)
        yield pa.record_batch({"cell": indices, "total": total.ravel()[indices]})

    partial_sums_df = fingerprints.mapInArrow(partial_sum, "cell long, total long")
    sums = partial_sums_df.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    total = np.zeros(shape, np.int64)
    total.flat[sums["cell"].to_numpy()] = sums["total"].to_numpy()
    return total


def _agreement(bits: np.ndarray) -> np.ndarray:
    """For each pair of bits, count the rows where they agree minus the rows where they differ."""
    signs = 2.0 * bits - 1
    return (signs.T @ signs).astype(np.int64)


def group_bits(agreement: np.ndarray, num_partitions: int) -> list[list[int]]:
    """Greedily group the most correlated bits into ``num_partitions`` partitions.

    Low-entropy bits share a partition, which can then be given a low threshold or skipped.
    """
    affinity = np.abs(agreement) * (1 - np.eye(FINGERPRINT_BITS, dtype=np.int64))
    remaining = list(range(FINGERPRINT_BITS))
    partitions = []
    for partition_id in range(num_partitions):
        width = len(remaining) // (num_partitions - partition_id)
        partition = [
            remaining.pop(affinity[np.ix_(remaining, remaining)].max(axis=1).argmax())
        ]
        while len(partition) < width:
            partition.append(
                remaining.pop(
                    affinity[np.ix_(remaining, partition)].sum(axis=1).argmax()
                )
            )
        partitions.append(partition)
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost valid thresholds per partition and row by dynamic programming.

    ``costs[partition, row, t]`` is the cost of threshold t, from 0 to the maximum distance d.
    A threshold of t uses t + 1 of the d + 1 units to allocate; a threshold of -1 costs nothing.
    """
    num_partitions, num_rows, num_units = costs.shape
    costs_by_units = np.pad(costs, ((0, 0), (0, 0), (1, 0)))
    min_cost = np.full((num_rows, num_units + 1), np.inf)
    min_cost[:, 0] = 0
    choices = np.zeros((num_partitions, num_rows, num_units + 1), np.int64)
    for partition in range(num_partitions):
        for budget in range(num_units, 0, -1):
            options = (
                costs_by_units[partition, :, : budget + 1] + min_cost[:, budget::-1]
            )
            choices[partition, :, budget] = options.argmin(axis=1)
            min_cost[:, budget] = options.min(axis=1)
    thresholds = np.empty((num_partitions, num_rows), np.int32)
    remaining = np.full(num_rows, num_units)
    for partition in reversed(range(num_partitions)):
        used = choices[partition, np.arange(num_rows), remaining]
        thresholds[partition], remaining = used - 1, remaining - used
    return thresholds


def choose_partition_count(num_fingerprints: int, max_distance: int) -> int:
    """Return the partition count with the lowest estimated cost, assuming uniform fingerprints.

    Wider partitions need more probes but yield fewer false positives, which pays off as the corpus
    grows. Counts above about half the distance are excluded: real fingerprints have correlated
    bits, so the buckets of narrow partitions are far more skewed than this estimate assumes.
    """

    def estimate_cost(num_partitions: int) -> float:
        width = FINGERPRINT_BITS // num_partitions
        probes = np.cumsum(
            [float(comb(width, flips)) for flips in range(max_distance + 1)]
        )
        costs = probes * (_PROBE_COST + num_fingerprints / 2**width)
        thresholds = allocate_thresholds(np.tile(costs, (num_partitions, 1, 1)))
        return costs[thresholds[thresholds >= 0]].sum()

    return min(range(2, max(2, max_distance // 2 + 1) + 1), key=estimate_cost)


class _CostModel:
    """Estimates the cost of probing one partition, assuming its segments are independent."""

    def __init__(
        self, partition: list[int], counts: np.ndarray, max_distance: int
    ) -> None:
        self._pieces = _split_into_segments(partition)
        self._fingerprints = max(1, counts[0].sum())
        probes = accumulate(
            comb(len(partition), flips) for flips in range(max_distance + 1)
        )
        self._probes = np.array(list(probes), float)
        # Fraction of all fingerprints at each exact distance, indexed by (segment, distance, value).
        self._shares = np.zeros((len(counts), max_distance + 1, counts.shape[1]))
        values = np.arange(counts.shape[1])
        for mask in values[np.bitwise_count(values) <= max_distance].tolist():
            self._shares[:, mask.bit_count()] += (
                counts[:, values ^ mask] / self._fingerprints
            )

    def costs(self, bits: np.ndarray) -> np.ndarray:
        """Return the estimated candidate count plus the probe cost, per row and threshold."""
        num_thresholds = len(self._probes)
        pmf = np.eye(num_thresholds, 1)
        for segment, fractions in zip(self._pieces, self._shares):
            segment_pmf = fractions[:, _pack_bits(bits, segment)]
            pmf = np.array(
                [
                    (pmf[: d + 1] * segment_pmf[d::-1]).sum(axis=0)
                    for d in range(num_thresholds)
                ]
            )
        return self._fingerprints * pmf.cumsum(axis=0).T + _PROBE_COST * self._probes


def _build_index_entries(
    fingerprints: DataFrame, partitions: list[list[int]], max_distance: int
) -> DataFrame:
    """Return one row per fingerprint and partition, with its ``value`` and ``threshold``."""
    shape = (
        len(partitions),
        len(_split_into_segments(max(partitions, key=len))),
        1 << _SEGMENT_BITS,
    )

    def count_values(bits: np.ndarray) -> np.ndarray:
        counts = np.zeros(shape, np.int64)
        for partition_id, partition in enumerate(partitions):
            for segment_id, segment in enumerate(_split_into_segments(partition)):
                counts[partition_id, segment_id] = np.bincount(
                    _pack_bits(bits, segment), minlength=shape[2]
                )
        return counts

    histograms = zip(partitions, _sum_over_batches(fingerprints, count_values, shape))
    models = [
        _CostModel(partition, counts, max_distance) for partition, counts in histograms
    ]

    def assign_thresholds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = _to_bit_matrix(batch)
            thresholds = allocate_thresholds(
                np.array([model.costs(bits) for model in models])
            )
            columns = {
                "fingerprint": np.tile(batch["fingerprint"], len(partitions)),
                "part": np.repeat(
                    np.arange(len(partitions), dtype=np.int32), len(batch)
                ),
                "value": np.concatenate(
                    [_pack_bits(bits, partition) for partition in partitions]
                ),
                "threshold": thresholds.ravel(),
            }
            yield pa.record_batch(columns)

    schema = "fingerprint long, part int, value long, threshold int"
    return fingerprints.mapInArrow(assign_thresholds, schema)


def _split_buckets_into_cells(entries: DataFrame, cell_size: int) -> DataFrame:
    """Bucket entries by partition and value, salting large buckets into cells of about ``cell_size``."""
    bucket_keys = ["part", "value"]
    counts_df = entries.groupBy(*bucket_keys).agg(
        ceil(count("*") / cell_size).alias("cells")
    )
    sized_df = lookup_join(entries, counts_df.filter("cells > 1"), bucket_keys)
    salt = pmod(xxhash64("fingerprint"), coalesce("cells", lit(1))).alias("salt")
    return sized_df.groupBy(*bucket_keys, salt).agg(
        collect_list(struct("fingerprint", "threshold")).alias("members"),
        F.max("threshold").alias("reach"),
        F.min("fingerprint").alias("lowest"),
        F.max("fingerprint").alias("highest"),
    )


def _build_flip_masks(cells: DataFrame, partitions: list[list[int]]) -> DataFrame:
    """Build all XOR masks up to the largest threshold, checking their count before broadcasting."""
    max_threshold = collect_scalar(cells, F.max("reach")) or 0
    distances = range(max_threshold + 1)
    if (
        sum(comb(len(bits), flips) for bits in partitions for flips in distances)
        > _MAX_FLIP_MASKS
    ):
        raise InputError("this distance needs too many probes; use more partitions")
    rows = (
        (partition_id, flips, sum(1 << bit for bit in flipped))
        for partition_id, bits in enumerate(partitions)
        for flips in distances
        for flipped in combinations(range(len(bits)), flips)
    )
    return broadcast(
        create_local_df(cells.sparkSession, rows, "part int, flips int, mask long")
    )


def _build_candidate_tiles(cells: DataFrame, partitions: list[list[int]]) -> DataFrame:
    """Return one row per cell pair: the source's ``probers`` and the target's ``candidates``.

    Cells are joined on their keys first and their members are attached afterwards, so a skewed
    bucket's work is distributed by cell. Only the lower fingerprint of a pair has to find the other.
    """
    probes_df = (
        cells.filter("reach >= 0")
        .withColumn("flips", explode(sequence(lit(0), "reach")))
        .join(_build_flip_masks(cells, partitions), ["part", "flips"])
        .select("part", expr("value ^ mask").alias("target"), "value", "salt", "lowest")
    )
    targets_df = cells.withColumnsRenamed({"value": "target", "salt": "target_salt"})
    source_keys = ["part", "value", "salt"]
    target_keys = ["part", "target", "target_salt"]
    pairs_df = probes_df.join(
        targets_df.select(*target_keys, "highest"), ["part", "target"]
    )
    pairs_df = pairs_df.filter("lowest < highest")

    flips = bit_count(expr("value ^ target"))
    probers = F.filter("members", lambda member: member.threshold >= flips).fingerprint
    probers_df = pairs_df.join(
        cells.select(*source_keys, "members"), source_keys
    ).select(*target_keys, probers.alias("probers"))
    candidates_df = targets_df.select(
        *target_keys, col("members.fingerprint").alias("candidates")
    )
    return probers_df.join(candidates_df, target_keys).select("probers", "candidates")


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[np.ndarray]:
    for batch in batches:
        probers, prober_offsets = flatten_lists(batch["probers"])
        candidates, offsets = flatten_lists(batch["candidates"])
        tile_ids = np.repeat(
            np.arange(len(batch), dtype=np.int32), np.diff(prober_offsets)
        )
        counts = np.diff(offsets)[tile_ids]
        for chunk in slice_by_size(counts, _PAIR_BATCH_SIZE):
            low = np.repeat(probers[chunk], counts[chunk])
            starts = np.repeat(offsets[tile_ids[chunk]], counts[chunk])
            high = candidates[starts + positions_within_runs(counts[chunk])]
            is_match = (low < high) & (
                np.bitwise_count((low ^ high).view(np.uint64)) <= max_distance
            )
            yield np.stack([high[is_match], low[is_match]])


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    num_partitions: int | None = None,
    cell_size: int = 1024,
) -> DataFrame:
    """Return edges that connect distinct ``fingerprint`` values within ``max_distance`` bits.

    Every candidate is verified, but each task emits only a spanning forest of its matching pairs,
    which preserves the connected components. The input is read three times and should be persisted.
    ``num_partitions`` and ``cell_size`` affect the cost, never the result; by default
    :func:`choose_partition_count` derives the former from the input size.
    """
    if not (
        0 <= max_distance < FINGERPRINT_BITS
        and (num_partitions is None or 2 <= num_partitions <= FINGERPRINT_BITS)
    ):
        raise InputError(
            f"cannot search distance {max_distance} with {num_partitions} partitions"
        )
    agreement = _sum_over_batches(
        fingerprints, _agreement, (FINGERPRINT_BITS, FINGERPRINT_BITS)
    )
    # A bit always agrees with itself, so agreement[0, 0] is the row count.
    partitions = group_bits(
        agreement,
        num_partitions or choose_partition_count(agreement[0, 0], max_distance),
    )
    cells = materialize(
        _split_buckets_into_cells(
            _build_index_entries(fingerprints, partitions, max_distance), cell_size
        )
    )
    return _build_candidate_tiles(cells, partitions).mapInArrow(
        lambda batches: spanning_edges(_verify_candidates(batches, max_distance)),
        EDGE_SCHEMA,
    )
