"""Queries that run each operator with production settings on a folder of ``<table>.parquet`` tables.

The tables are ``documents``, ``labels``, ``pages`` and ``embeddings``. Large results, such as token
ids, are reported as digests; call the operators directly for the full output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    concat_ws,
    crc32,
    expr,
    greatest,
    length,
    lower,
    lpad,
    regexp_extract,
    row_number,
    sha2,
    size,
    transform,
)

from shelflife.llm import bpe, top_k
from shelflife.llm.chunks import tokenizer_path
from shelflife.llm.exact_dedup import ascii_lowercase, find_exact_duplicates
from shelflife.llm.main_text import extract_main_text
from shelflife.llm.merkle import build_manifest
from shelflife.llm.mixing import plan_mix
from shelflife.llm.pii import detect_pii, train_tagger
from shelflife.llm.pii_examples import generate_synthetic_examples
from shelflife.llm.pii_patterns import PATTERN_KINDS
from shelflife.llm.quality import document_statistics, fit_quality_model
from shelflife.llm.secret_scan import detect_secrets
from shelflife.llm.simhash import find_near_duplicates
from shelflife.llm.spelling import extract_words, find_spelling_variants
from shelflife.llm.token_files import read_token_files, write_token_files
from shelflife.llm.url_filter import Rule, classify_urls, extract_path
from shelflife.operators.joins import lookup_join
from shelflife.session import materialize, create_scratch_folder
from shelflife.sources.tables import Export

QUALITY_THRESHOLD = 0.7
EXACT_DEDUP_PARAMS = {"normalise": ascii_lowercase, "keep": "largest"}
NEAR_DEDUP_PARAMS = {"shingle_words": 4, "max_distance": 4}
MIX_PARAMS = {"budget_share": 1.0, "max_repeats": 3}
SPELLING_PARAMS = {"min_length": 6, "min_count": 5, "ratio": 5}
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def reference_sql(name: str) -> str:
    """Return the DuckDB reference SQL for the named query."""
    return (files("shelflife.llm") / "sql" / f"{name}.sql").read_text("utf-8")


def _format_spans(spans: Column) -> Column:
    entries = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(entries, ",")


def _build_span_report(
    docs: DataFrame,
    spans: Column,
    is_base: Callable[[Column], Column],
    kinds: Sequence[str],
) -> DataFrame:
    """Report each document's base span counts by kind, base span digest and full span list."""
    base_spans = F.filter("found", is_base)

    def count_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span.kind == kind)).cast("long")

    return docs.select("doc_id", spans.alias("found")).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(col("found")).alias("spans"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report counts and a digest of each document's regex PII spans, plus its full span list."""
    spans = detect_pii("text", train_tagger(generate_synthetic_examples(spark)))
    docs = Export(spark, folder).table("documents")
    return _build_span_report(docs, spans, lambda span: ~span.tagged, PATTERN_KINDS)


def manifest_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's Merkle leaf, language subroot, corpus root and inclusion proof."""
    return build_manifest(Export(spark, folder).table("documents")).proofs()


def spelling_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each frequent word's count, similar words, canonical form and root."""
    docs = Export(spark, folder).table("documents")
    return find_spelling_variants(
        extract_words(docs, SPELLING_PARAMS["min_length"]), **SPELLING_PARAMS
    )


def summarize_bpe_round_trip(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each row's BPE token count and digests of its token ids and decoded bytes."""
    vocabulary = bpe.read_vocabulary(tokenizer_path(RANK_FILE, tokenizer_dir))
    return bpe.encode(docs, vocabulary, with_decoded=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with the multilingual BPE ranks and summarise the result."""
    return summarize_bpe_round_trip(
        Export(spark, folder).table("documents"), tokenizer_dir
    )


def assign_cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3, 1, ... to the sources in code point order, nulls last."""
    # The unpartitioned window is safe because it sees only one row per source.
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return docs.select("source").distinct().withColumn("weight", source_index % 3 + 1)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return word counts per document: its size, its source's size and target, and words sampled."""
    docs = Export(spark, folder).table("documents")
    sampled_words = (col("size") * col("copies")).alias("taken")
    plan_df = plan_mix(docs, assign_cyclic_weights(docs), **MIX_PARAMS)
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top ten other vectors by inner product for every hundredth vector id."""
    embeddings = Export(spark, folder).table("embeddings")
    vectors = embeddings.select(
        "vec_id", top_k.quantize("embedding", 1024).alias("vector")
    )
    return top_k.search(
        top_k.build_index(vectors), vectors.filter("vec_id % 100 = 0"), k=10
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main text of every page and its length."""
    pages = Export(spark, folder).table("pages")
    texts = pages.select("page_id", "url", extract_main_text("html").alias("text"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def label_pages(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``url`` and ``bad`` for pages whose path ends in the id of a labelled document.

    A page is bad if that document is labelled as low quality or toxic.
    """
    doc_id = regexp_extract(
        extract_path("url"), r"/([0-9]+)(\.[a-z]+|/)?\z", 1
    ).try_cast("long")
    is_low_quality = col("quality") == 0
    is_toxic = col("toxic") == 1
    doc_labels_df = labels.groupBy("doc_id").agg(
        F.max(greatest(is_low_quality, is_toxic)).alias("bad")
    )
    urls_df = pages.select("url", doc_id.alias("doc_id"))
    return lookup_join(urls_df, doc_labels_df, "doc_id", "inner").select("url", "bad")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allow or block using ``URL_RULES``, falling back to host reputation."""
    tables = Export(spark, folder)
    pages = tables.table("pages")
    return classify_urls(pages, label_pages(pages, tables.table("labels")), URL_RULES)


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the labels, excluding the 25% of documents held out for evaluation."""
    return Export(spark, folder).table("labels").filter(~_is_held_out())


def compute_quality_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``statistics`` feature vector for each document."""
    return docs.select("doc_id", document_statistics("text").alias("statistics"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    features_df = materialize(
        compute_quality_features(Export(spark, folder).table("documents"))
    )
    score = fit_quality_model(features_df, training_labels(spark, folder)).score(
        "statistics"
    )
    scored_df = features_df.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the largest id among its exact duplicates, ignoring ASCII case."""
    groups_df = find_exact_duplicates(
        Export(spark, folder).table("documents"), **EXACT_DEDUP_PARAMS
    )
    digest = col("sha256").alias("text_sha256")
    return groups_df.select("doc_id", "keep_id", "group_size", "kept", digest)


def token_file_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each one's offset, length and checksum."""
    docs = Export(spark, folder).table("documents")
    output_dir = create_scratch_folder(spark, "tokens")
    write_token_files(
        docs, output_dir, tokenizer_path(TOKENIZER_FILE, tokenizer_dir), END_OF_DOCUMENT
    )
    return read_token_files(spark, output_dir, packed=True).select(
        "doc_id",
        "start",
        expr("octet_length(ids) div 4").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate component."""
    components_df = find_near_duplicates(
        Export(spark, folder).table("documents"), **NEAR_DEDUP_PARAMS
    )
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return components_df.select("doc_id", fingerprint_hex, "component_id")
