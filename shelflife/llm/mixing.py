"""Mix sources to target weights, filling each source's word budget as a subset-sum problem."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    least,
    lit,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shelflife.llm.documents import (
    document_key,
    require_integer_ids,
    select_documents_by_key,
)
from shelflife.operators.joins import lookup_join
from shelflife.operators.scans import OrderedScan
from shelflife.session import materialize

# Words of the budget reserved for the knapsack solver, on the first attempt and on each retry.
KNAPSACK_WORDS = (1 << 16, 1 << 19, 1 << 22)

_QUOTA_SCHEMA = (
    "source string, size long, source_size long, target double, epochs long, extra long"
)


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    num_words = regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))
    return coalesce(num_words, lit(0)).cast("long")


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Select the same fraction of each length within ``budget``, carrying rounding to shorter ones."""
    fraction = budget / int(lengths @ counts)
    selected, carry = np.zeros_like(counts), 0.0
    for i in np.argsort(-lengths):
        length, count = int(lengths[i]), int(counts[i])
        carry += fraction * length * count
        selected[i] = max(
            0, min(count, budget // length, int(carry / length + rng.random()))
        )
        carry -= selected[i] * length
        budget -= selected[i] * length
    return selected


def _binary_split(count: int) -> Iterator[int]:
    """Yield 1, 2, 4, ... and a remainder, whose subset sums cover every number up to ``count``."""
    chunk_size = 1
    while count > 0:
        yield min(chunk_size, count)
        count = count - chunk_size
        chunk_size = chunk_size * 2


def _solve_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the counts whose word total is closest to ``budget``, preferring the lower on ties."""
    # Overshooting by more than the budget, or by a whole document, is never optimal.
    max_total = budget + min(budget, int(lengths.max()))
    usable_counts = np.minimum(counts, max_total // lengths).tolist()
    items = [
        (i, chunk_size)
        for i, count in enumerate(usable_counts)
        for chunk_size in _binary_split(count)
    ]
    reachable = np.arange(max_total + 1) == 0
    last_item = np.zeros(max_total + 1, np.int32)
    for item in rng.permutation(len(items)):
        if reachable[budget]:
            break
        i, chunk_size = items[item]
        item_words = chunk_size * lengths[i]
        new_totals = item_words + np.flatnonzero(
            reachable[:-item_words] & ~reachable[item_words:]
        )
        reachable[new_totals], last_item[new_totals] = True, item
    totals = np.flatnonzero(reachable)
    total = totals[np.abs(totals - budget).argmin()]
    selected = np.zeros_like(counts)
    while total:
        i, chunk_size = items[last_item[total]]
        selected[i] += chunk_size
        total -= chunk_size * lengths[i]
    return selected


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Choose how many of the ``counts`` documents of each positive length fill ``budget`` words.

    All but ``KNAPSACK_WORDS`` are allocated proportionally, preserving the length distribution.
    The size of the bounded knapsack's DP table then depends on the longest document, not on the
    corpus. If the solver misses the budget, it retries with a larger portion of it, and the closest
    attempt is returned.
    """
    rng, attempts = np.random.default_rng(seed), []
    for knapsack_words in KNAPSACK_WORDS:
        selected = _allocate_proportionally(
            lengths, counts, max(0, budget - knapsack_words), rng
        )
        selected += _solve_knapsack(
            lengths, counts - selected, budget - int(lengths @ selected), rng
        )
        attempts.append(selected)
        if lengths @ selected == budget or knapsack_words >= budget:
            break
    return min(attempts, key=lambda attempt: abs(lengths @ attempt - budget))


def _with_stratum(df: DataFrame) -> DataFrame:
    """Add ``stratum``, a null-safe join key that wraps the source in a struct."""
    return df.withColumn("stratum", struct("source"))


def _compute_source_targets(
    histogram: DataFrame, weights: DataFrame, budget_share: float, max_repeats: int
) -> DataFrame:
    """Compute each source's target by water-filling: its weight times a common level, up to its cap.

    Sources reach their caps in order of cap-to-weight ratio. Assuming that only the first k are
    capped never overestimates the level and is exact for some k, so the maximum is the true level.
    """
    weight = col("weight")
    source_weights = weights.groupBy("source").agg(
        F.sum(weight.cast("double")).alias("weight")
    )
    source_weights = _with_stratum(source_weights.filter(weight > 0)).drop("source")
    source_size = F.sum(col("size") * col("documents")).alias("source_size")
    sources = (
        histogram.groupBy("stratum")
        .agg(source_size)
        .join(source_weights, "stratum", "left")
    )

    # These unpartitioned windows only process one row per source.
    cap = (max_repeats * col("source_size")).cast("double")
    global_window = Window.partitionBy()
    ordered_window = Window.orderBy(cap / weight, "stratum")
    preceding = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    capped_words = coalesce(F.sum(when(weight > 0, cap)).over(preceding), lit(0))
    uncapped_weight = F.sum(weight).over(global_window) - coalesce(
        F.sum(weight).over(preceding), lit(0)
    )
    budget = budget_share * F.sum("source_size").over(global_window)
    with_level = sources.withColumn(
        "level", try_divide(budget - capped_words, uncapped_weight)
    )
    uncapped_target = coalesce(weight * F.max("level").over(global_window), lit(0))
    return with_level.select(
        "stratum", "source_size", least(cap, uncapped_target).alias("target")
    )


def _compute_quotas(histogram: DataFrame, seed: int) -> DataFrame:
    """Compute full ``epochs`` per source and length, and how many documents get an ``extra`` copy."""

    def fit_source(table: pa.Table) -> pa.Table:
        table = table.sort_by("size")
        lengths = table["size"].to_numpy()
        counts = table["documents"].to_numpy()
        epochs = np.zeros_like(counts)
        extra = np.zeros_like(counts)
        has_words = lengths > 0
        if has_words.any():
            epochs[has_words], remainder = divmod(
                round(table["target"][0].as_py()), int(lengths @ counts)
            )
            extra[has_words] = fit_budget(
                lengths[has_words], counts[has_words], remainder, seed
            )
        result = table.select(["source", "size", "source_size", "target"])
        return result.append_column("epochs", [epochs]).append_column("extra", [extra])

    # Groups stay small: a source of n words has fewer than 1 + sqrt(2n) distinct lengths.
    return _with_stratum(
        histogram.groupBy("source").applyInArrow(fit_source, _QUOTA_SCHEMA)
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Compute how many ``copies`` of each row to include in the mix.

    ``weights`` has the columns ``source`` and ``weight``. The budget, ``budget_share`` of all words,
    is split across sources by weight. Each source is capped at ``max_repeats`` times its size, and
    the excess is redistributed. A source is repeated in full as many times as fits its target.
    :func:`fit_budget` decides how many documents of each length fill the remainder, and a seeded
    hash selects them, so the result is deterministic regardless of input partitioning. The other
    output columns are ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``key``.

    Null is treated as a regular source, and a source without a positive weight gets no copies. Null
    or blank texts are never selected. Texts are never truncated, so a source with only a few long
    documents may miss its target. Duplicate rows and rows with null ids count as documents. Other
    columns are ignored, and empty input gives an empty result. Ids must be integers.
    """
    require_integer_ids(docs, doc_id)
    key = document_key(doc_id, text, source).alias("key")
    sizes = docs.select(
        key, col(source).alias("source"), word_count(text).alias("size")
    )
    sizes = _with_stratum(materialize(sizes))
    histogram = sizes.groupBy("stratum", "source", "size").agg(
        F.count("*").alias("documents")
    )
    targets = _compute_source_targets(histogram, weights, budget_share, max_repeats)
    quotas = _compute_quotas(lookup_join(histogram, targets, "stratum"), seed).drop(
        "source"
    )

    group_cols = ["stratum", "size"]
    hashed = sizes.withColumn("draw", xxhash64(lit(seed), "key"))
    ranked = (
        OrderedScan.over(hashed, "draw", group_cols)
        .with_running_total("rank", lit(1))
        .rows
    )
    copies = col("epochs") + (col("rank") <= col("extra")).cast("long")
    return lookup_join(ranked, quotas, group_cols).select(
        col("key.id").alias("doc_id"),
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        "key",
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Return the mixed dataset: each row, with all its columns, repeated per :func:`plan_mix`."""
    plan = plan_mix(
        docs, weights, budget_share, max_repeats, seed, doc_id, text, source
    )
    selected_keys = plan.select(
        explode(array_repeat("key", col("copies").cast("int"))).alias("key")
    )
    return select_documents_by_key(
        docs, document_key(doc_id, text, source), selected_keys
    )
