"""Build small corpora for tests. All text is synthetic."""

from __future__ import annotations

from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelflife.llm.queries import reference_sql
from shelflife.operators.frames import create_local_df
from tests.comparison import sort_rows

SCHEMAS = {
    "documents": "doc_id long, text string, source string",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}

# Column names that the operators use internally.
_CLASHING_COLUMNS = (
    "bad block content copies digest fingerprint form hash host ids key label leaf n node path"
    " place position rank root row rule run score serial site size start statistics target tree"
    " weight word"
).split()
_SYLLABLES = "an be ci do el fa gu hi jo ka lü mé no pa qui ro su ti".split()


def generate_text(num_words: int, seed: int) -> str:
    """Generate sentences and paragraphs of random synthetic words."""
    rng, parts, separator = Random(seed), [], ". "
    for _ in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        parts.append(word.capitalize() if "." in separator else word)
        separator = rng.choices((" ", ", ", ". ", ".\n"), (40, 3, 3, 1))[0]
        parts.append(separator)
    return "".join(parts[:-1]) + "."


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "two  words  ",
    "it's THEY'LL  \n\n  9 000,5 \xa0x  y　\x1c\x85 z",
    "Ünï İ ẞ 苑 🙂\x00 ﻿<|endoftext|>",
    "a" * 3001,
    generate_text(40_000, seed=1),
)
# Every edge-case text, plus a duplicate row, a duplicate id with different text, and a null id.
EDGE_CASE_DOCUMENTS = (
    *((doc_id, text, "odd") for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
    (3, "word", "odd"),
    (4, "another text under a taken id", None),
    (None, "a text without an id", None),
)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add extra columns whose names collide with the operators' internal columns."""
    return df.withColumns(
        dict.fromkeys(_CLASHING_COLUMNS, create_map(lit("extra"), lit(1)))
    )


def frame(spark: SparkSession, table: str, rows) -> DataFrame:
    """Create a DataFrame with a corpus table's schema and apply :func:`with_clashing_columns`."""
    return with_clashing_columns(create_local_df(spark, rows, SCHEMAS[table]))


def write_tables(folder: Path, **tables) -> str:
    """Write all corpus tables; omitted tables are empty."""
    folder.mkdir(parents=True)
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, ())]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def read_stored_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a stored table without Spark."""
    arrow_table = pq.read_table(Path(folder, f"{table}.parquet"), columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def run_reference_sql(query: str, folder: str) -> list[tuple]:
    """Run a query's reference SQL in DuckDB and return the sorted rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return sort_rows(connection.sql(reference_sql(query)).fetchall())


def generate_labeled_corpus(doc_ids: range) -> tuple[list[tuple], list[tuple]]:
    """Generate labeled documents from three sources. Every fifth text is deliberately corrupted."""
    corruptions = (
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: text.replace(" ", " | "),
        lambda text: " ".join(text.split()[:1] * 100),
    )
    docs, labels = [], []
    for doc_id in doc_ids:
        text, is_clean = generate_text(60 + doc_id * 37 % 400, doc_id), doc_id % 5 > 0
        docs.append(
            (
                doc_id,
                text if is_clean else corruptions[doc_id % 3](text),
                f"s{doc_id % 3}",
            )
        )
        labels.append((doc_id, int(is_clean), 0))
    return docs, labels
