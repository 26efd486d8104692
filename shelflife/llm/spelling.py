"""Map spelling variants of a word to its most frequent spelling."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from shelflife.errors import InputError
from shelflife.llm.near_words import find_near_word_pairs
from shelflife.operators.frames import explode_records
from shelflife.operators.joins import lookup_join
from shelflife.session import materialize

LETTERS = r"A-Za-zÀ-ÿ"


def _ascii_lowercase(word: Column) -> Column:
    """Lowercase only A-Z. ``lower`` is much faster, but is only correct for all-ASCII words."""
    is_ascii = octet_length(word) == length(word)
    translated = translate(word, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(word)).otherwise(translated)


def extract_words(
    docs: DataFrame, min_length: int = 1, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters.

    Only A-Z are lowercased. Null or empty text produces no rows, and long texts are scanned in
    full. Duplicate rows are not deduplicated, null ids are preserved, and other columns are ignored.
    """
    matches = regexp_extract_all(text, lit(f"[{LETTERS}]{{{max(1, min_length)},}}"), 0)
    words = docs.select(col(doc_id).alias("doc_id"), explode(matches).alias("word"))
    return words.withColumn("word", _ascii_lowercase(col("word")))


def _summarize_neighbours(vocabulary: DataFrame, ratio: float) -> DataFrame:
    """Count each word's edit neighbours and pick the most frequent one if it meets ``ratio``.

    Words with no neighbours are omitted.
    """
    pairs = find_near_word_pairs(vocabulary)
    directed_pairs = explode_records(
        {
            "word": col(src),
            "n": col(src_count),
            "form": col(dst),
            "form_n": col(dst_count),
        }
        for src, src_count, dst, dst_count in (
            ("word", "n", "other", "other_n"),
            ("other", "other_n", "word", "n"),
        )
    )
    sort_key = struct((-col("form_n")).alias("rarity"), "form")
    best_form = F.min(when(col("form_n") >= col("n") * ratio, sort_key))
    return (
        pairs.select(directed_pairs)
        .groupBy("word")
        .agg(count("*").alias("n_near"), best_form.alias("best"))
        .selectExpr("word", "n_near", "best.form", "-best.rarity AS form_n")
    )


def _resolve_root_forms(forms: DataFrame) -> DataFrame:
    """Find the root of each word that has a form, using pointer jumping to halve paths per pass."""
    roots = forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_hops = lookup_join(
            roots, roots.selectExpr("word AS root", "root AS beyond"), "root"
        )
        next_hops = materialize(next_hops)
        roots = next_hops.select("word", coalesce("beyond", "root").alias("root"))
        if next_hops.filter("beyond IS NOT NULL").isEmpty():
            return roots


def find_spelling_variants(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    ratio: float = 5,
    word: str = "word",
) -> DataFrame:
    """Build a vocabulary from ``occurrences`` and map each word to its canonical spelling.

    The input has one row per word occurrence. The output has one row per ``word`` with at least
    ``min_length`` code points and a count ``n`` of at least ``min_count``. ``n_near`` is the number
    of vocabulary words at edit distance 1. The most frequent of these is the word's ``form`` if its
    count, ``form_n``, is at least ``ratio`` times ``n``; otherwise both are null. ``root`` is the
    result of following ``form`` transitively, or the word itself if it has no form.

    Frequency ties are broken by code point order. Null and empty words are dropped, long words are
    compared in full, and duplicate rows are all counted. Other columns are ignored, and empty input
    produces empty output.
    """
    if ratio <= 1:
        raise InputError(
            "the ratio must exceed 1, or two words could be each other's form"
        )
    vocabulary = materialize(
        occurrences.groupBy(col(word).alias("word")).agg(count("*").alias("n"))
        # Combining the length check with the count prevents predicate pushdown, so it runs once
        # per distinct word instead of once per occurrence.
        .filter(when(length("word") >= max(1, min_length), col("n")) >= min_count)
    )
    forms = materialize(_summarize_neighbours(vocabulary, ratio))
    return (
        vocabulary.join(forms, "word", "left")
        .join(_resolve_root_forms(forms), "word", "left")
        .withColumns(
            {"root": coalesce("root", "word"), "n_near": coalesce("n_near", lit(0))}
        )
        .select("word", "form", "root", "n", "n_near", "form_n")
    )
