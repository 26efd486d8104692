"""Traversal of references between rows, as declared by a list of foreign keys.

Ids are not unique across tables, so a row is always identified by ``table_name`` and ``row_id``,
its *row key*. A DataFrame of row keys is called a *ledger*.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, expr, lit, struct, when

from shelflife.functions.logic import any_of
from shelflife.operators.frames import collect_scalar, union_all
from shelflife.operators.joins import lookup_join
from shelflife.session import create_scratch_folder
from shelflife.sources.schemas import group_by_physical_table
from shelflife.sources.tables import Tables

# Ids come first: a join's sort is fast only on its first key, and table names have low cardinality.
ROW_KEY = ["row_id", "table_name"]
PARENT_KEY = ["parent_id", "parent_table"]

# Takes one level of a ledger and returns the same rows, optionally read back from storage.
Materializer = Callable[[DataFrame], DataFrame]


def unstored(level: DataFrame) -> DataFrame:
    """A no-op ``Materializer``: the level is recomputed wherever it is used."""
    return level


@dataclass(frozen=True)
class ForeignKey:
    """A reference from ``column`` of the ``children`` tables to the id of a ``parent`` row.

    ``parent`` is ``None`` for a polymorphic key, where each row names it in ``parent_table``.
    ``where`` is a SQL predicate selecting the rows to which the key applies. With ``own_type``, a
    row belongs to a contact only if both have the same ``object_type_id``.
    """

    children: tuple[str, ...]
    column: str
    parent: str | None
    where: str = "true"
    own_type: bool = False

    def applies_in(self, physical_table: str) -> Column:
        """Return a predicate for the rows of a physical table that this foreign key applies to."""
        predicate = expr(self.where)
        if physical_table not in self.children:
            predicate &= col("source_table").isin(
                group_by_physical_table(self.children)[physical_table]
            )
        return (
            predicate & col("object_type_id").isNotNull()
            if self.own_type
            else predicate
        )

    def fields(self) -> dict[str, Column]:
        """Return the columns that describe a child row's reference to its parent."""
        any_type = lit(None).cast("int")
        return {
            "link_column": lit(self.column),
            "parent_table": lit(self.parent) if self.parent else col("parent_table"),
            "parent_id": col(self.column),
            "required_type": col("object_type_id") if self.own_type else any_type,
        }


# Links an owner to its own contact row, which may not exist for a former resident.
CONTACT_SELF_KEY = ForeignKey(("contact",), "contact_id", "contact")


def group_links_by_level(
    root: str, foreign_keys: Sequence[ForeignKey]
) -> list[list[ForeignKey]]:
    """Group a tree of foreign keys under ``root`` by level, from the top down."""
    levels, parent_tables = [], {root}
    while level := [fk for fk in foreign_keys if fk.parent in parent_tables]:
        levels.append(level)
        parent_tables = {child for fk in level for child in fk.children} - {root}
    return levels


def find_path_to_root(
    table: str, foreign_keys: Sequence[ForeignKey]
) -> tuple[ForeignKey, ...]:
    """Return the foreign keys from ``table`` up to the root, omitting their other child tables."""
    for fk in foreign_keys:
        if table in fk.children:
            return (
                replace(fk, children=(table,)),
                *find_path_to_root(fk.parent, foreign_keys),
            )
    return ()


def collect_references(tables: Tables, foreign_keys: Iterable[ForeignKey]) -> DataFrame:
    """Return a row per child row and applicable foreign key, scanning each physical table once."""
    fks_by_table: dict[str, list[ForeignKey]] = {}
    for fk in foreign_keys:
        for physical_table in group_by_physical_table(fk.children):
            fks_by_table.setdefault(physical_table, []).append(fk)
    return union_all(
        _collect_table_references(tables, physical_table, fks)
        for physical_table, fks in fks_by_table.items()
    )


def _collect_table_references(
    tables: Tables, physical_table: str, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    predicates = [fk.applies_in(physical_table) for fk in foreign_keys]
    fields = [fk.fields() for fk in foreign_keys]
    children_df = tables.labelled(physical_table).filter(any_of(predicates))
    if len(foreign_keys) == 1:
        return children_df.select(
            *ROW_KEY, *(value.alias(name) for name, value in fields[0].items())
        )

    def resolve_field(name: str) -> Column:
        cases = (
            when(col("link") == index, fk_fields[name])
            for index, fk_fields in enumerate(fields)
        )
        return coalesce(*cases).alias(name)

    # Unpivot emits one row per foreign key without the per-row array that explode would need.
    index_cols = [
        when(predicate, index).alias(f"link_{index}")
        for index, predicate in enumerate(predicates)
    ]
    unpivoted_df = children_df.unpivot(
        children_df.columns, index_cols, "link_name", "link"
    ).dropna(subset="link")
    return unpivoted_df.select(*ROW_KEY, *map(resolve_field, fields[0]))


def rename_to_parent_key(ledger_df: DataFrame) -> DataFrame:
    """Rename a ledger's row key to the parent key columns used by :func:`collect_references`."""
    return ledger_df.withColumnsRenamed(dict(zip(ROW_KEY, PARENT_KEY)))


def resolve_owners(tables: Tables, path: Sequence[ForeignKey]) -> DataFrame:
    """Return ``row_id`` and ``owner_id`` for each row whose references resolve along ``path``."""
    resolved_df = collect_references(tables, path[:1]).select("row_id", *PARENT_KEY)
    for fk in path[1:]:
        next_hop_df = collect_references(tables, [fk]).select(
            *ROW_KEY, struct(*PARENT_KEY).alias("onward")
        )
        resolved_df = resolved_df.join(
            rename_to_parent_key(next_hop_df), PARENT_KEY
        ).select("row_id", "onward.*")
    return resolved_df.select("row_id", col("parent_id").alias("owner_id")).dropna()


def find_owned_rows(
    tables: Tables,
    owners_df: DataFrame,
    foreign_keys: Sequence[ForeignKey],
    materializer: Materializer = unstored,
) -> DataFrame:
    """Return the ledger of the contacts in ``owners_df`` and all of their descendant rows.

    ``foreign_keys`` must form a tree under ``contact``. Each row includes the ``contact_id`` and
    ``object_type_id`` of its owner.
    """
    owner_cols = ["contact_id", "object_type_id"]
    if "object_type_id" not in owners_df.columns:
        owners_df = owners_df.withColumn("object_type_id", lit(None).cast("int"))
    parents_df = owners_df.select(
        lit("contact").alias("table_name"),
        col("contact_id").alias("row_id"),
        *owner_cols,
    )
    return find_descendants(
        tables, "contact", parents_df, (*foreign_keys, CONTACT_SELF_KEY), materializer
    )


def find_descendants(
    tables: Tables,
    root: str,
    parents_df: DataFrame,
    foreign_keys: Sequence[ForeignKey],
    materializer: Materializer = unstored,
) -> DataFrame:
    """Return all descendants of a ledger of ``root`` rows, inheriting its non-key columns.

    ``foreign_keys`` must form a tree under ``root``. There is one join per level, however many
    tables it has, and ``materializer`` may persist each level so that the next one reads from it.
    """
    inherited_cols = parents_df.drop(*ROW_KEY).columns
    level_dfs = []
    for level_fks in group_links_by_level(root, foreign_keys):
        level_parents_df = parents_df.filter(
            col("table_name").isin(sorted({fk.parent for fk in level_fks}))
        )
        children_df = collect_references(tables, level_fks).filter(
            col("parent_id").isNotNull()
        )
        children_df = lookup_join(
            children_df, rename_to_parent_key(level_parents_df), PARENT_KEY, "inner"
        )
        if any(fk.own_type for fk in level_fks):
            children_df = children_df.filter(
                "coalesce(required_type, object_type_id) <=> object_type_id"
            )
        parents_df = materializer(children_df.select(*ROW_KEY, *inherited_cols))
        level_dfs.append(parents_df)
    return union_all(level_dfs)


def closure(
    tables: Tables, seed_df: DataFrame, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Return the ``seed_df`` ledger and every row that references it, directly or transitively.

    The search is breadth-first, so ``depth`` is the shortest distance, and it terminates on cycles
    because each row is visited once. Each iteration scans only the tables that can reference the
    current frontier.
    """
    # Partitioning by depth lets one scan read all visited rows, however deep the search goes.
    scratch_dir = create_scratch_folder(tables.spark, "closure")
    reader = tables.spark.read.schema("table_name string, row_id bigint, depth int")
    new_rows_df = seed_df
    for depth in itertools.count():
        new_rows_df.select(*ROW_KEY).write.parquet(f"{scratch_dir}/depth={depth}")
        visited_df = reader.parquet(scratch_dir)
        frontier_df = visited_df.filter(col("depth") == depth)
        frontier_tables = collect_scalar(frontier_df, collect_set("table_name"))
        incoming_fks = [
            fk for fk in foreign_keys if fk.parent in (None, *frontier_tables)
        ]
        if not frontier_tables or not incoming_fks:
            return visited_df
        new_rows_df = (
            collect_references(tables, incoming_fks)
            .filter(col("parent_table").isin(frontier_tables))
            .join(rename_to_parent_key(frontier_df), PARENT_KEY)
            .select(*ROW_KEY)
            .distinct()
            .join(visited_df, ROW_KEY, "left_anti")
        )
