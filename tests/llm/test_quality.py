"""Tests that the quality classifier matches its formula and generalizes to held-out documents."""

import zlib

import numpy as np
import pytest

from shelflife.llm import queries
from shelflife.llm.quality import (
    QualityModel,
    drop_low_quality_documents,
    fit_from_moments,
    fit_quality_model,
)
from tests.comparison import collect_sorted_rows, collect_sorted_values
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_TEXTS,
    frame,
    generate_labeled_corpus,
    read_stored_rows,
    write_tables,
)


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_classifies_held_out_documents_accurately(spark, sample_export):
    labels = dict(read_stored_rows(sample_export, "labels", "doc_id", "quality"))
    rows = queries.quality_scores(spark, sample_export).collect()
    assert len(rows) == len(read_stored_rows(sample_export, "documents", "doc_id"))
    for row in rows:
        assert (row.held_out, row.predicted) == (
            is_held_out(row.doc_id),
            row.score >= 0.7,
        )
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.95


def reference_scores(features_by_class, features, pooling, shrinkage):
    train_features = np.vstack(features_by_class)
    class_covs = [np.cov(rows.T, bias=True) for rows in features_by_class]
    pooled_cov = sum(
        len(rows) * covariance
        for rows, covariance in zip(features_by_class, class_covs)
    ) / len(train_features)
    ridge = (shrinkage * train_features.var(axis=0).mean() + 1e-4) * np.eye(
        len(pooled_cov)
    )
    log_scores = []
    for rows, covariance in zip(features_by_class, class_covs):
        regularized_cov = (1 - shrinkage) * (
            (1 - pooling) * covariance + pooling * pooled_cov
        ) + ridge
        centered = features - rows.mean(axis=0)
        mahalanobis_sq = (centered @ np.linalg.inv(regularized_cov) * centered).sum(
            axis=1
        )
        log_scores.append(
            np.log(len(rows) + 1)
            - mahalanobis_sq / 2
            - np.linalg.slogdet(regularized_cov)[1] / 2
        )
    return np.exp(log_scores[1] - np.logaddexp(*log_scores))


def test_scores_match_regularized_gaussian_posteriors():
    rng = np.random.default_rng(0)
    features_by_class = [
        rng.normal(n, 1, (50 + 30 * n, 3)) @ rng.normal(size=(3, 3)) for n in (0, 1)
    ]
    design_matrices = [np.insert(rows, 0, 1, axis=1) for rows in features_by_class]
    model = fit_from_moments(
        np.array([rows.T @ rows for rows in design_matrices]),
        pooling=0.3,
        shrinkage=0.2,
    )
    features = np.vstack(features_by_class)
    assert model.probabilities(features) == pytest.approx(
        reference_scores(features_by_class, features, 0.3, 0.2)
    )


def test_query_fits_on_training_split_only(spark, sample_export):
    docs = spark.read.parquet(f"{sample_export}/documents.parquet")
    features_by_id = dict(collect_sorted_rows(queries.compute_quality_features(docs)))
    labels = read_stored_rows(sample_export, "labels", "doc_id", "quality")
    features_by_class = [
        np.array(
            [
                features_by_id[doc_id]
                for doc_id, quality in labels
                if quality == label and not is_held_out(doc_id)
            ]
        )
        for label in (0, 1)
    ]
    expected = reference_scores(
        features_by_class, np.array(list(features_by_id.values())), 0.5, 0.02
    )
    actual = collect_sorted_rows(
        queries.quality_scores(spark, sample_export), "doc_id", "score"
    )
    assert [score for _, score in actual] == pytest.approx(expected, abs=1e-6)


def test_threshold_is_inclusive(spark):
    docs = frame(spark, "documents", [(1, "text", None)])
    constant_model = QualityModel(0.0)
    row_counts = [
        drop_low_quality_documents(docs, constant_model, threshold).count()
        for threshold in (0.5, 0.5000001)
    ]
    assert row_counts == [1, 0]


def test_scores_edge_cases_and_uses_only_valid_training_labels(spark, tmp_path):
    docs, labels = generate_labeled_corpus(range(100, 200))
    flipped_labels = [
        (doc_id, 1 - quality if is_held_out(doc_id) else quality, toxic)
        for doc_id, quality, toxic in labels
    ]
    ignored_labels = [
        (None, 1, 0),
        (2, None, 0),
        (6, 7, 0),
        (8, 0, 0),
        (8, 1, 0),
        *flipped_labels[:20],
    ]
    scores = []
    for name, label_rows in (
        ("sound", labels),
        ("odd", flipped_labels + ignored_labels),
    ):
        folder = write_tables(
            tmp_path / name, documents=[*EDGE_CASE_DOCUMENTS, *docs], labels=label_rows
        )
        scores.append(
            [
                score
                for _, _, score, _ in collect_sorted_rows(
                    queries.quality_scores(spark, folder)
                )
            ]
        )
    assert scores[0] == pytest.approx(scores[1])
    assert [0 <= score <= 1 for score in scores[0]] == [True] * (
        len(EDGE_CASE_DOCUMENTS) + len(docs)
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1 / 2), ([(2, 1, 0), (6, 1, 0)], 3 / 4)]
)
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, folder_of, labels, score
):
    scores_df = queries.quality_scores(
        spark, folder_of(documents=EDGE_CASE_DOCUMENTS, labels=labels)
    )
    assert collect_sorted_values(scores_df, "score") == pytest.approx(
        [score] * len(EDGE_CASE_DOCUMENTS)
    )


def test_filter_keeps_high_quality_documents_regardless_of_length(spark):
    rows, labels = generate_labeled_corpus(range(200))
    docs = frame(spark, "documents", [*rows, (200, EDGE_CASE_TEXTS[-1], None)])
    model = fit_quality_model(
        queries.compute_quality_features(docs), frame(spark, "labels", labels[:100])
    )
    filtered_df = drop_low_quality_documents(docs, model, threshold=0.7)
    assert filtered_df.dtypes == docs.dtypes
    assert collect_sorted_values(filtered_df, "doc_id") == [
        *(doc_id for doc_id, quality, _ in labels if quality),
        200,
    ]
