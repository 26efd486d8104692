"""Document table helpers shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    count,
    explode,
    lit,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from shelflife.errors import InputError


def text_bytes(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def require_integer_ids(docs: DataFrame, doc_id: str) -> None:
    """Fail fast if the id column is not integral. Other ids can be converted with ``xxhash64``."""
    id_type = docs.select(doc_id).schema[0].dataType
    if not isinstance(id_type, IntegralType):
        raise InputError(f"{doc_id} must hold integers, not {id_type.simpleString()}")


def document_key(doc_id: str, *content_cols: str) -> Column:
    """Build a compact, non-null key that distinguishes documents with duplicate or null ids."""
    # Cast to the type of a stored key; joining on mismatched types would add a shuffle.
    return struct(doc_id, xxhash64(*content_cols)).cast("struct<id: long, hash: long>")


def select_documents_by_key(
    docs: DataFrame, key: Column, keys_df: DataFrame
) -> DataFrame:
    """Return each row of ``docs`` once per occurrence of its ``key`` in ``keys_df.key``.

    Operators work on narrow rows and join the text back here, in one shuffle. Rows with equal keys
    count as one document and are deduplicated before the shuffle, so duplicates cannot cause skew.
    """
    keyed_df = docs.select(key.alias("key"), struct("*").alias("row")).dropDuplicates(
        ["key"]
    )
    counts_df = keys_df.groupBy("key").agg(count("*").alias("copies"))
    exploded_df = keyed_df.join(counts_df, "key").select(
        "row", explode(sequence(lit(1), "copies"))
    )
    return exploded_df.select("row.*")
