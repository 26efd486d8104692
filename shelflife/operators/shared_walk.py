"""Traversal of multiple delete cascades in one pass, with a bitmask of those reaching each row."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from shelflife.functions.logic import any_of
from shelflife.operators.frames import explode_records, union_all
from shelflife.operators.joins import lookup_join
from shelflife.operators.links import (
    CONTACT_SELF_KEY,
    PARENT_KEY,
    ROW_KEY,
    ForeignKey,
    Materializer,
    rename_to_parent_key,
    group_links_by_level,
    unstored,
)
from shelflife.sources.schemas import group_by_physical_table
from shelflife.sources.tables import Tables


def build_bitmask(flags: Iterable[tuple[Column, int]]) -> Column:
    """Return the bitwise OR of the bits whose conditions are true."""
    masks = (when(condition, bits).otherwise(0) for condition, bits in flags)
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks, lit(0).cast("bigint"))


def _build_parent_references(
    tables: Tables, physical_table: str, link_masks: Mapping[ForeignKey, int]
) -> DataFrame:
    """Return one row per source row and parent reference, merging links with the same target.

    ``any_type`` is the bitmask of the links that apply to any owner type. ``own_type`` is the
    bitmask of those that require the owner's type to match the row's ``required_type``.
    """
    link_conditions = [
        (link, link.applies_in(physical_table), bits)
        for link, bits in link_masks.items()
    ]

    def build_reference(column: str, parent: str) -> dict:
        def build_type_mask(own_type: bool) -> Column:
            return build_bitmask(
                (condition, bits)
                for link, condition, bits in link_conditions
                if (link.column, link.parent, link.own_type)
                == (column, parent, own_type)
            )

        parent_key = {"parent_id": col(column), "parent_table": parent}
        return {
            **parent_key,
            "any_type": build_type_mask(False),
            "own_type": build_type_mask(True),
        }

    references = starmap(
        build_reference,
        dict.fromkeys((link.column, link.parent) for link in link_masks),
    )
    has_typed_links = any(link.own_type for link in link_masks)
    required_type = col("object_type_id") if has_typed_links else lit(None).cast("int")
    return (
        tables.labelled(physical_table)
        .filter(any_of(condition for _, condition, _ in link_conditions))
        .select(
            *ROW_KEY, required_type.alias("required_type"), explode_records(references)
        )
        .filter("parent_id IS NOT NULL AND any_type | own_type <> 0")
    )


def build_combined_cascade_ledger(
    tables: Tables,
    owners_df: DataFrame,
    cascades: Mapping[int, Sequence[ForeignKey]],
    materializer: Materializer = unstored,
) -> DataFrame:
    """Build one ledger for multiple cascades from ``contact``, with a ``bits`` mask for each row.

    ``cascades`` maps each bit to its foreign keys. ``owners_df`` has one row per ``contact_id``,
    with its ``object_type_id`` and the ``bits`` of the cascades that select it. Each level scans
    each physical table once and runs a single join for all cascades. A row that two cascades reach
    through different columns appears twice, but never with the same bit.
    """
    levels = defaultdict(lambda: defaultdict(lambda: defaultdict(int)))
    for bit, cascade in cascades.items():
        for depth, links in enumerate(
            group_links_by_level("contact", (*cascade, CONTACT_SELF_KEY))
        ):
            for link in links:
                for physical_table in group_by_physical_table(link.children):
                    levels[depth][physical_table][link] |= bit

    inherited_bits = expr(
        "bits & (any_type | if(required_type = object_type_id, own_type, 0))"
    )
    parents_df = owners_df.withColumns(
        {"table_name": lit("contact"), "row_id": col("contact_id")}
    )
    level_dfs = []
    for links_by_table in levels.values():
        references_df = union_all(
            _build_parent_references(tables, physical_table, links)
            for physical_table, links in links_by_table.items()
        )
        parent_tables = sorted(
            {link.parent for links in links_by_table.values() for link in links}
        )
        parent_keys_df = rename_to_parent_key(
            parents_df.filter(col("table_name").isin(parent_tables))
        )
        children_df = lookup_join(
            references_df, parent_keys_df, PARENT_KEY, "inner"
        ).withColumn("bits", inherited_bits)
        parents_df = materializer(
            children_df.filter("bits <> 0").select(*ROW_KEY, "object_type_id", "bits")
        )
        level_dfs.append(parents_df)
    return union_all(level_dfs)
