"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage takes the Spark session, the previous stage's output and the table directory. Every stage
except the last preserves its input columns, whatever their names, and leaves their values unchanged.
All stages process text without truncation, treat null text as an empty string, and return an empty
DataFrame for empty input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelflife.llm import queries
from shelflife.llm.exact_dedup import drop_exact_duplicates
from shelflife.llm.mixing import mix_sources
from shelflife.llm.quality import drop_low_quality_documents, fit_quality_model
from shelflife.llm.simhash import drop_near_duplicates
from shelflife.session import MaterializedResult
from shelflife.sources.tables import Export


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents and drop low-scoring documents.

    Scores depend only on the text, so duplicate rows are kept or dropped together. A score equal to
    the threshold passes. With no labels, every document scores 0.5 and is dropped.
    """
    model = fit_quality_model(
        queries.compute_quality_features(docs), queries.training_labels(spark, sf_dir)
    )
    return drop_low_quality_documents(docs, model, queries.QUALITY_THRESHOLD)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep the document with the largest id.

    Identical rows collapse to one. Non-null ids take precedence over null ids.
    """
    return drop_exact_duplicates(docs, **queries.EXACT_DEDUP_PARAMS)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each SimHash near-duplicate cluster.

    Texts with no words form one cluster. Non-null ids take precedence over null ids, ties are
    broken by a hash of the text, and identical rows collapse to one.
    """
    return drop_near_duplicates(docs, **queries.NEAR_DEDUP_PARAMS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target. Upsampled rows keep their original id.

    Null is treated as a separate source. Texts with no words are dropped, and duplicate rows count
    as separate documents.
    """
    return mix_sources(docs, queries.assign_cyclic_weights(docs), **queries.MIX_PARAMS)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode every row of the mix and decode it to verify the round trip.

    Returns one row per input row, including duplicates and null ids. Empty text yields no tokens.
    """
    return queries.summarize_bpe_round_trip(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet.

    Each result is released once the next is written, so at most two corpus copies are stored.
    """
    docs = Export(spark, sf_dir).table("documents")
    previous = None
    for _, stage in STAGES:
        result = MaterializedResult(spark, partial(stage, spark, docs, sf_dir))
        if previous:
            previous.release()
        docs, previous = result.rows, result
    return docs
