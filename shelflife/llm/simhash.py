"""Near-duplicate detection using SimHash fingerprints of word shingles."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, struct

from shelflife.errors import InputError
from shelflife.llm.components import connected_components
from shelflife.llm.documents import (
    document_key,
    require_integer_ids,
    select_documents_by_key,
    text_bytes,
)
from shelflife.llm.pigeonhole import FINGERPRINT_BITS, find_hamming_edges
from shelflife.operators.joins import lookup_join
from shelflife.session import materialize

_SEED = 42


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    # On bytes, lower() and split() only handle ASCII letters and ASCII whitespace.
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, FINGERPRINT_BITS)
    majority_bits = bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return int.from_bytes(np.packbits(majority_bits).tobytes(), "little", signed=True)


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the SimHash fingerprint of a text as a long.

    Each bit is set if it is set in more than half of the shingles' XXH64 hashes. A text with fewer
    than ``shingle_words`` words forms a single shingle. Null text or text with no words returns 0.
    """
    if shingle_words < 1:
        raise InputError("a shingle needs at least one word")

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return compute_fingerprints(text_bytes(text))


def find_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
    partitions: int | None = None,
) -> DataFrame:
    """Assign each row to a connected component of near-duplicate documents.

    Returns ``doc_id``, ``fingerprint``, ``component_id``, ``representative`` and ``key`` per row.
    Fingerprints within a Hamming distance of ``max_distance`` are connected by an edge. The
    document with the smallest id is the component's representative, and its id is the component
    id. Fingerprints are deduplicated before the search, so exact duplicates add no search cost.

    Null texts and texts with no words have fingerprint 0 and are matched like any other. Long texts
    are hashed in full. Duplicate rows get the same result, and sharing an id does not connect two
    documents. A null id is the representative only if the component has no non-null id. Other
    columns are ignored, and empty input produces empty output. Ids must be integers.
    """
    require_integer_ids(docs, doc_id)
    fingerprint = simhash(text, shingle_words).alias("fingerprint")
    fingerprinted = materialize(
        docs.select(document_key(doc_id, text).alias("key"), fingerprint)
    )
    sort_key = struct(col("key.id").isNull().alias("id_is_null"), "key")
    distinct_fingerprints = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    edges = find_hamming_edges(
        distinct_fingerprints.select("fingerprint"), max_distance, partitions
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    with_roots = distinct_fingerprints.join(roots, "fingerprint", "left")
    with_roots = with_roots.withColumn("root", coalesce("root", "fingerprint"))
    representatives = with_roots.groupBy("root").agg(F.min("first").alias("first"))
    labelled = lookup_join(with_roots.drop("first"), representatives, "root")
    return lookup_join(fingerprinted, labelled, "fingerprint").select(
        col("key.id").alias("doc_id"),
        "fingerprint",
        col("first.key.id").alias("component_id"),
        (col("key") == col("first.key")).alias("representative"),
        "key",
    )


def drop_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
    partitions: int | None = None,
) -> DataFrame:
    """Keep one representative row per :func:`find_near_duplicates` component, with all columns."""
    components = find_near_duplicates(
        docs, doc_id, text, shingle_words, max_distance, partitions
    )
    representative_keys = components.filter("representative").select("key").distinct()
    return select_documents_by_key(
        docs, document_key(doc_id, text), representative_keys
    )
