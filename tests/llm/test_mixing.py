"""Tests that per-source token targets follow the weights and the sampled documents meet them."""

import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelflife.llm import queries
from shelflife.llm.mixing import fit_budget, mix_sources, plan_mix
from shelflife.operators.frames import create_local_df
from tests.comparison import sort_rows, collect_sorted_rows, collect_sorted_values
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, frame, read_stored_rows

WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        tokens_per_weight = (sum(source_sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if tokens_per_weight * weights[source] > 3 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: tokens_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * source_sizes[source]
            del weights[source]


def get_target_errors_by_source(spark, folder):
    doc_sizes, source_sizes = [], Counter()
    for doc_id, text, source in read_stored_rows(
        folder, "documents", "doc_id", "text", "source"
    ):
        doc_sizes.append((doc_id, len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))))
        source_sizes[source] += doc_sizes[-1][1]
    targets = reference_targets(source_sizes)
    sampled_tokens = Counter()
    rows = queries.source_mix(spark, folder).collect()
    assert sort_rows((row.doc_id, row.size) for row in rows) == sort_rows(doc_sizes)
    for row in rows:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in [copies * row.size for copies in range(4)]
        sampled_tokens[row.source] += row.taken
    return {
        source: abs(sampled_tokens[source] - target)
        for source, target in targets.items()
    }


def test_sample_corpus_meets_every_source_target(spark, sample_export):
    assert max(get_target_errors_by_source(spark, sample_export).values()) <= 1


def test_handles_edge_cases_and_capped_sources(spark, folder_of, many_partitions):
    large_source_rows = [
        (doc_id, "five words of one text", "Z") for doc_id in range(100, 3100)
    ]
    small_source_rows = [(50, None, "empty"), (51, "one two", "é"), (52, "one", "")]
    errors = get_target_errors_by_source(
        spark,
        folder_of(
            documents=[*EDGE_CASE_DOCUMENTS, *large_source_rows, *small_source_rows]
        ),
    )
    assert errors.pop("odd") <= 20_000 and max(errors.values()) <= 3


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 5), min_size=1, max_size=4),
    st.floats(0, 1),
    st.integers(0, 5),
)
def test_knapsack_finds_total_closest_to_budget(histogram, budget_fraction, seed):
    lengths = np.array(list(histogram))
    counts = np.array(list(histogram.values()))
    budget = int(budget_fraction * (lengths @ counts))
    selected_counts = fit_budget(lengths, counts, budget, seed)
    totals = (
        lengths @ choice for choice in product(*(range(count + 1) for count in counts))
    )
    assert abs(lengths @ selected_counts - budget) == min(
        abs(total - budget) for total in totals
    )
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()


def test_large_budget_is_met_exactly_and_preserves_length_distribution():
    lengths = np.arange(1, 20_001)
    counts = 10**9 // lengths
    budget = int(lengths @ counts) * 3 // 10
    selected_counts = fit_budget(lengths, counts, budget, seed=0)
    assert lengths @ selected_counts == budget
    assert selected_counts / counts == pytest.approx(0.3, abs=0.001)


def test_feasible_budget_is_met_with_few_large_lengths():
    selected_counts = fit_budget(
        np.array([7001, 9000]), np.array([30, 30]), 210_030, seed=0
    )
    assert selected_counts.tolist() == [30, 0]


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs = frame(
        spark, "documents", [(n, "word " * (1 + n % 3), "web") for n in range(200)]
    )
    weights = create_local_df(spark, [("web", 1.0)], WEIGHTS_SCHEMA)

    def collect_plan(df, seed):
        return collect_sorted_rows(
            plan_mix(df, weights, budget_share=0.5, seed=seed), "doc_id", "copies"
        )

    assert (
        collect_plan(docs.repartition(5), seed=0)
        == collect_plan(docs, seed=0)
        != collect_plan(docs, seed=1)
    )


def test_mix_sources_upsamples_and_drops_whole_rows(spark):
    rows = [
        (1, "a b", None),
        (1, "a b", None),
        (2, "c d e f", "web"),
        (3, "g h i j", "unlisted"),
    ]
    docs = frame(spark, "documents", rows)
    mixed_df = mix_sources(
        docs, create_local_df(spark, [(None, 2.0), ("web", 1.0)], WEIGHTS_SCHEMA)
    )
    assert mixed_df.dtypes == docs.dtypes
    assert collect_sorted_values(mixed_df, "doc_id") == [1, 1, 1, 1, 2]
