"""Document quality scoring with regularised quadratic discriminant analysis (QDA)."""

from __future__ import annotations

from dataclasses import dataclass
from math import asin, log1p, sqrt
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, when
from pyspark.sql.types import ArrayType, DoubleType

from shelflife.errors import InputError
from shelflife.llm.batches import decoded
from shelflife.llm.characters import (
    DIGIT,
    LOWER,
    MARK,
    UPPER,
    classify_code_points,
    to_code_points,
)
from shelflife.llm.documents import text_bytes
from shelflife.operators.joins import lookup_join

FEATURE_NAMES = (
    "words",
    "characters per word",
    "lines per word",
    "capitals among letters",
    "digits among characters",
    "symbols among characters",
    "sentence marks per word",
    "words seen shortly before",
    "words that repeat the last",
    "lines seen before",
)

# Ordinary sentence punctuation. Every other mark counts as a symbol.
_SENTENCE_PUNCTUATION = ".,;:?'\"()-"
# Smooth ratios as if each text had this many extra plain words, to reduce noise on short texts.
_SMOOTHING_WORDS = 20
_SMOOTHING_CHARACTERS = 5 * _SMOOTHING_WORDS
_WINDOW_WORDS = 64
_MIN_VARIANCE = 1e-4


def _arcsine_ratio(numerator: int, denominator: int) -> float:
    """Apply the variance-stabilising arcsine square root transform to a ratio."""
    return asin(sqrt(min(1, numerator / denominator)))


def text_statistics(text: str) -> list[float]:
    """Compute the features in ``FEATURE_NAMES`` for a whole text, transformed to be roughly normal.

    No feature depends on specific words. All of them saturate as a text grows, so a text longer
    than any training example is not an outlier.
    """
    words = text.split()
    lines = [line for line in text.splitlines() if line.strip()]
    char_counts = np.bincount(
        classify_code_points(to_code_points(text)), minlength=MARK + 1
    ).tolist()
    num_letters = char_counts[LOWER] + char_counts[UPPER]
    num_visible = num_letters + char_counts[DIGIT] + char_counts[MARK]
    num_punctuation = sum(map(text.count, _SENTENCE_PUNCTUATION))
    windows = (
        words[i : i + _WINDOW_WORDS] for i in range(0, len(words), _WINDOW_WORDS)
    )
    return [
        _arcsine_ratio(len(words), len(words) + _SMOOTHING_WORDS),
        log1p((num_visible + _SMOOTHING_CHARACTERS) / (len(words) + _SMOOTHING_WORDS)),
        _arcsine_ratio(len(lines), len(words) + _SMOOTHING_WORDS),
        _arcsine_ratio(char_counts[UPPER], num_letters + _SMOOTHING_CHARACTERS),
        _arcsine_ratio(char_counts[DIGIT], num_visible + _SMOOTHING_CHARACTERS),
        _arcsine_ratio(
            char_counts[MARK] - num_punctuation, num_visible + _SMOOTHING_CHARACTERS
        ),
        _arcsine_ratio(num_punctuation, len(words) + _SMOOTHING_WORDS),
        _arcsine_ratio(
            len(words) - sum(map(len, map(set, windows))), len(words) + _SMOOTHING_WORDS
        ),
        _arcsine_ratio(sum(map(eq, words, words[1:])), len(words) + _SMOOTHING_WORDS),
        _arcsine_ratio(len(lines) - len(set(lines)), len(lines) + 1),
    ]


@arrow_udf(ArrayType(DoubleType()))
def _compute_batch_statistics(texts: pa.Array) -> pa.Array:
    return pa.array(list(map(text_statistics, decoded(texts))), pa.list_(pa.float64()))


def document_statistics(text: Column | str) -> Column:
    """Apply :func:`text_statistics` to a column, treating null as an empty string."""
    return _compute_batch_statistics(text_bytes(text))


@dataclass(frozen=True)
class _Gaussian:
    """One class's Gaussian. Its covariance is factored once, so scoring is a matrix product."""

    mean: np.ndarray
    inverse_cholesky: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        mahalanobis = np.square((features - self.mean) @ self.inverse_cholesky.T).sum(
            axis=1
        )
        return np.log(self.inverse_cholesky.diagonal()).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """Prior log odds of high quality, plus the low- and high-quality Gaussians if both were seen."""

    log_odds: float
    classes: tuple[_Gaussian, _Gaussian] | None = None

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of high quality for each feature row."""
        log_odds = np.full(len(features), self.log_odds)
        if self.classes:
            low_quality, high_quality = self.classes
            log_odds += high_quality.log_density(features) - low_quality.log_density(
                features
            )
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, features: Column | str) -> Column:
        """Score a :func:`document_statistics` column as a probability from 0 to 1, never null."""

        @arrow_udf("double")
        def probability(rows: pa.Array) -> pa.Array:
            matrix = rows.flatten().to_numpy().reshape(-1, len(FEATURE_NAMES))
            return pa.array(self.probabilities(matrix))

        return probability(features)


def _compute_class_moments(training_df: DataFrame) -> np.ndarray:
    """Compute each class's Gram matrix of (1, features): count, sums and cross products."""
    terms = ["1d", *(f"statistics[{i}]" for i in range(len(FEATURE_NAMES)))]
    upper_indices = np.triu_indices(len(terms))
    sum_exprs = ", ".join(
        f"sum({terms[i]} * {terms[j]})" for i, j in zip(*upper_indices)
    )
    moments = np.zeros((2, len(terms), len(terms)))
    for label, totals in (
        training_df.groupBy("label").agg(expr(f"array({sum_exprs})")).collect()
    ):
        moments[label][upper_indices] = moments[label].T[upper_indices] = totals
    return moments


def fit_from_moments(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> QualityModel:
    """Fit a model from the Gram matrices of (1, features) for the low- and high-quality classes."""
    counts = moments[:, 0, 0]
    log_odds = float(np.log((counts[1] + 1) / (counts[0] + 1)))
    if not counts.all():
        return QualityModel(log_odds)

    def compute_mean_and_covariance(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mean = sums[0, 1:] / sums[0, 0]
        return mean, sums[1:, 1:] / sums[0, 0] - np.outer(mean, mean)

    means, covariances = zip(*map(compute_mean_and_covariance, moments))
    pooled_cov = np.average(covariances, axis=0, weights=counts)
    mean_variance = (
        compute_mean_and_covariance(moments.sum(axis=0))[1].diagonal().mean()
    )
    ridge = (shrinkage * mean_variance + _MIN_VARIANCE) * np.eye(len(pooled_cov))
    classes = []
    for mean, class_cov in zip(means, covariances):
        blended_cov = (1 - pooling) * class_cov + pooling * pooled_cov
        cholesky_factor = np.linalg.cholesky((1 - shrinkage) * blended_cov + ridge)
        classes.append(_Gaussian(mean, np.linalg.inv(cholesky_factor)))
    return QualityModel(log_odds, tuple(classes))


def fit_quality_model(
    features_df: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    pooling: float = 0.5,
    shrinkage: float = 0.02,
) -> QualityModel:
    """Fit a model on the labelled rows of ``features_df`` (``doc_id``, ``statistics``).

    Each class covariance is shrunk towards the pooled covariance by ``pooling``, then towards the
    identity scaled by the mean feature variance by ``shrinkage``, so that a near-constant feature
    cannot dominate. Only two aggregated rows are collected to the driver.

    Labels other than 0 and 1, null ids and ids with conflicting labels are ignored; duplicate
    labels count once. If either class is missing or the tables are empty, every text scores the
    smoothed fraction of positive labels. Other columns are ignored.
    """
    if not (0 <= pooling <= 1 and 0 <= shrinkage <= 1):
        raise InputError("pooling and shrinkage lie between 0 and 1")
    raw_labels_df = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    consistent_label = when(F.min("label") == F.max("label"), F.min("label")).alias(
        "label"
    )
    valid_labels_df = (
        raw_labels_df.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(consistent_label)
        .dropna()
    )
    training_df = lookup_join(
        features_df.select("doc_id", "statistics"), valid_labels_df, "doc_id", "inner"
    )
    return fit_from_moments(_compute_class_moments(training_df), pooling, shrinkage)


def drop_low_quality_documents(
    docs: DataFrame, model: QualityModel, threshold: float, text: str = "text"
) -> DataFrame:
    """Return the rows whose text scores at least ``threshold``, unchanged and without a shuffle.

    The score depends only on the full text, with null treated as an empty string. Duplicate rows
    are therefore kept or dropped together, other columns are ignored, and empty input stays empty.
    """
    return docs.filter(model.score(document_statistics(text)) >= threshold)
