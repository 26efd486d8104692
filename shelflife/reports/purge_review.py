"""Dry-run reports that check each purge against the deletion limit and legal holds."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Sequence
from functools import partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from shelflife.errors import InputError
from shelflife.functions.measures import exceeds_percent, percent
from shelflife.operators.frames import (
    explode_records,
    materialize_locally,
    collect_scalar,
    union_all,
)
from shelflife.operators.joins import (
    flag_matches,
    lookup_join,
    matched,
    hide_partitioning,
)
from shelflife.operators.links import resolve_owners, find_path_to_root
from shelflife.operators.shared_walk import build_bitmask, build_combined_cascade_ledger
from shelflife.plans.readings import build_id_rule_ledger
from shelflife.plans.removal import to_ledger
from shelflife.plans.units import UNITS_TABLE, get_retired_tree_nodes
from shelflife.policy import DEFAULT_POLICY, Policy
from shelflife.rules import (
    accounts,
    cascades,
    communities,
    invoices,
    readings,
    side_tables,
)
from shelflife.rules.invoices import LINES_TABLE, SUBSCRIPTION_LINES_TABLE
from shelflife.session import LazyValue, parallel_map, materialize, scratch_scope
from shelflife.sources.schemas import (
    COMMUNITY_OBJECT_TYPE,
    TENANT_OBJECT_TYPE,
    group_by_physical_table,
)
from shelflife.sources.tables import TableOverlay, Tables
from shelflife.sources.warehouse import open_tables


class _ReviewContext:
    """Selects the rows each purge would delete from unmodified tables, using the jobs' rules.

    Results shared by several purges are computed lazily and cached.
    """

    def __init__(self, tables: Tables, policy: Policy) -> None:
        self.tables, self.policy = tables, policy
        self._reading_cutoff = LazyValue(
            lambda: collect_scalar(
                tables.table("reading"), readings.first_recent_id(policy)
            )
        )
        owner_columns = ("contact_id", "object_type_id")
        self._closed = LazyValue(
            lambda: materialize(
                communities.closed_contacts(tables, policy).select(*owner_columns)
            )
        )

    def closed_contacts(self) -> DataFrame:
        return self._closed()

    def inactive_contacts(self) -> DataFrame:
        return accounts.inactive_contacts(self.tables, self.policy)

    def stale_accounts(self) -> DataFrame:
        stale = accounts.stale_accounts(self.tables, self.policy)
        return stale.withColumn("object_type_id", lit(None).cast("int"))

    def readings_by_range(self) -> DataFrame:
        in_id_range = col("reading_id").between(1, lit(self._reading_cutoff()))
        deletable = readings.deletable_readings(self.tables, self.policy)
        return to_ledger(deletable.filter(in_id_range), "reading")

    def readings_by_id_link(self) -> DataFrame:
        return build_id_rule_ledger(self.tables, self._reading_cutoff(), self.policy)

    def units(self) -> DataFrame:
        return get_retired_tree_nodes(self.tables, self._closed()).withColumn(
            "table_name", lit(UNITS_TABLE)
        )

    def orphans(self) -> DataFrame:
        return side_tables.orphans(self.tables, materialize)

    def unheld_lines(self) -> DataFrame:
        return to_ledger(
            invoices.get_old_lines_without_hold(self.tables, self.policy), LINES_TABLE
        )

    def lines_by_due_date(self) -> DataFrame:
        lines = materialize(
            to_ledger(
                invoices.get_expired_invoice_lines(self.tables, self.policy),
                LINES_TABLE,
            )
        )
        dependent_lines = invoices.get_dependent_subscription_lines(self.tables, lines)
        return lines.union(to_ledger(dependent_lines, SUBSCRIPTION_LINES_TABLE))

    def expired_invoices(self) -> DataFrame:
        deletable = materialize(
            invoices.build_aged_invoice_ledger(self.tables, self.policy).filter(
                "NOT held"
            )
        )
        return invoices.with_invoice_dependents(self.tables, deletable, materialize)

    def email_attachments(self) -> DataFrame:
        return side_tables.email_content(self.tables, self.policy).filter("expired")

    def dated_side_records(self) -> DataFrame:
        dated_records = self.tables.labelled(*side_tables.horizons(self.policy))
        return dated_records.filter(side_tables.is_expired(self.policy))

    def delete_tier(self) -> DataFrame:
        return self.tables.labelled(LINES_TABLE).filter(
            invoices.line_retention_tier(self.policy) == "delete"
        )


class _ContactPurge(NamedTuple):
    """A cascading delete from the contacts selected by an owner rule and a SQL filter."""

    cascade: cascades.Cascade
    owners: Callable[[_ReviewContext], DataFrame]
    where: str = "true"


_CONTACT_PURGES = {
    "purge_all_targets": _ContactPurge(
        cascades.ANY_CONTACT, _ReviewContext.closed_contacts
    ),
    "purge_staged_accounts": _ContactPurge(
        cascades.STALE_ACCOUNT, _ReviewContext.stale_accounts
    ),
    "purge_inactive_accounts": _ContactPurge(
        cascades.INACTIVE_ACCOUNT, _ReviewContext.inactive_contacts
    ),
    "purge_closed_communities": _ContactPurge(
        cascades.COMMUNITY,
        _ReviewContext.closed_contacts,
        f"object_type_id = {COMMUNITY_OBJECT_TYPE}",
    ),
    "purge_tenant_contacts": _ContactPurge(
        cascades.TENANT_CONTACT,
        _ReviewContext.inactive_contacts,
        f"object_type_id = {TENANT_OBJECT_TYPE}",
    ),
    "purge_contacts_by_level": _ContactPurge(
        cascades.FIVE_LEVELS, _ReviewContext.closed_contacts
    ),
}
# Maps each non-contact ledger builder to the purges that delete its rows.
_PURGES_BY_LEDGER_BUILDER = {
    _ReviewContext.readings_by_range: ["purge_readings_by_range"],
    _ReviewContext.readings_by_id_link: [
        "purge_readings_by_id_link",
        "purge_all_targets",
    ],
    _ReviewContext.units: ["purge_community_units"],
    _ReviewContext.orphans: ["purge_orphans"],
    _ReviewContext.unheld_lines: ["purge_invoice_lines_with_holds"],
    _ReviewContext.lines_by_due_date: ["purge_lines_by_due_date"],
    _ReviewContext.expired_invoices: ["purge_expired_invoices"],
    _ReviewContext.email_attachments: ["purge_email_attachments"],
    _ReviewContext.dated_side_records: ["purge_side_tables"],
    _ReviewContext.delete_tier: ["tier_invoice_lines"],
}
PURGES = tuple(
    dict.fromkeys(chain(_CONTACT_PURGES, *_PURGES_BY_LEDGER_BUILDER.values()))
)
_PURGE_BITS = {purge: 1 << index for index, purge in enumerate(PURGES)}


def _build_contact_purge_ledger(
    review: _ReviewContext, purges: Collection[str]
) -> DataFrame:
    """Build a ledger for several contact purges in one traversal, running each owner rule once."""
    purges_by_bit = {_PURGE_BITS[purge]: _CONTACT_PURGES[purge] for purge in purges}

    def select_owners(rule: Callable[[_ReviewContext], DataFrame]) -> DataFrame:
        bitmask = build_bitmask(
            (expr(p.where), bit) for bit, p in purges_by_bit.items() if p.owners is rule
        )
        return rule(review).select(
            "contact_id", "object_type_id", bitmask.alias("bits")
        )

    owners = (
        union_all(
            map(
                select_owners,
                dict.fromkeys(purge.owners for purge in purges_by_bit.values()),
            )
        )
        .groupBy("contact_id")
        .agg(
            F.max("object_type_id").alias("object_type_id"),
            bit_or("bits").alias("bits"),
        )
    )
    links_by_bit = {bit: purge.cascade.links for bit, purge in purges_by_bit.items()}
    return build_combined_cascade_ledger(
        review.tables, materialize(owners), links_by_bit, materialize
    )


def _iter_ledger_tasks(
    review: _ReviewContext, purges: Collection[str]
) -> Iterator[Callable[[], DataFrame]]:
    """Yield independent ledger tasks. Each row's ``bits`` mask marks the purges that delete it."""

    def build_tagged_ledger(
        builder: Callable[[_ReviewContext], DataFrame], bitmask: int
    ) -> DataFrame:
        return builder(review).select(
            "table_name", lit(bitmask).cast("bigint").alias("bits")
        )

    if contact_purges := [purge for purge in _CONTACT_PURGES if purge in purges]:
        yield partial(_build_contact_purge_ledger, review, contact_purges)
    for builder, purge_names in _PURGES_BY_LEDGER_BUILDER.items():
        if bitmask := sum(
            _PURGE_BITS[purge] for purge in purge_names if purge in purges
        ):
            yield partial(build_tagged_ledger, builder, bitmask)


def deletion_limit_gate(
    spark: SparkSession,
    folder: str,
    policy: Policy = DEFAULT_POLICY,
    purges: Sequence[str] = PURGES,
) -> DataFrame:
    """Count the rows each purge would delete per table and check them against the deletion limit.

    Each purge is evaluated independently. Tables it does not affect are omitted.
    """
    if not purges or set(purges) - set(PURGES):
        raise InputError(f"the purges must be among {', '.join(PURGES)}")
    tables = open_tables(spark, folder)

    def count_ledger_rows(task: Callable[[], DataFrame]) -> DataFrame:
        return materialize_locally(task().groupBy("table_name", "bits").count())

    with scratch_scope():
        counts = union_all(
            parallel_map(
                spark,
                count_ledger_rows,
                _iter_ledger_tasks(_ReviewContext(tables, policy), purges),
            )
        )
    physical_tables = group_by_physical_table(
        collect_scalar(counts, collect_set("table_name")) or ["reading"]
    )
    deletion_counts = (
        counts.select(
            "*",
            explode_records(
                {"purge_name": name, "bit": bit} for name, bit in _PURGE_BITS.items()
            ),
        )
        .filter("bits & bit <> 0")
        .groupBy("purge_name", "table_name")
        .agg(F.sum("count").alias("chosen"))
    )
    rows_to_delete = col("chosen")
    total_rows = col("row_count")
    over_limit = exceeds_percent(
        rows_to_delete, total_rows, policy.max_deletion_percent
    )
    is_refused = bool_or(over_limit).over(Window.partitionBy("purge_name"))
    return deletion_counts.join(
        tables.row_counts(physical_tables), "table_name"
    ).select(
        "purge_name",
        "table_name",
        total_rows.alias("total_rows"),
        rows_to_delete.alias("rows_to_delete"),
        percent(rows_to_delete, total_rows).alias("percentage"),
        over_limit.alias("over_limit"),
        when(is_refused, "REFUSED").otherwise("ALLOWED").alias("status"),
    )


def _get_cascaded_line_ids(tables: Tables, policy: Policy) -> dict[str, DataFrame]:
    """Map each contact purge that cascades to invoice lines to the line ids it would delete.

    Owning contacts are resolved once per distinct join path, and only those are evaluated.
    """
    paths = {
        name: find_path_to_root(LINES_TABLE, purge.cascade.links)
        for name, purge in _CONTACT_PURGES.items()
    }
    line_ids_by_purge = {}
    for path in dict.fromkeys(filter(None, paths.values())):
        line_owners = materialize(
            resolve_owners(tables, path).toDF("invoice_detail_id", "contact_id")
        )
        tenancies = matched(tables.table("tenant"), line_owners.select("contact_id"))
        review = _ReviewContext(TableOverlay(tables, {"tenant": tenancies}), policy)
        for name, purge in _CONTACT_PURGES.items():
            if paths[name] == path:
                target_contacts = (
                    purge.owners(review).filter(purge.where).select("contact_id")
                )
                line_ids_by_purge[name] = lookup_join(
                    line_owners, target_contacts, "contact_id", "left_semi"
                ).drop("contact_id")
    return line_ids_by_purge


def held_invoices_at_risk(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """List invoices under legal hold with lines that a purge ignoring holds would delete.

    The rules run only on the held invoices' lines and bills, so no full cascade is built.
    """
    tables = open_tables(spark, folder)
    hold_counts = (
        invoices.get_held_invoices(tables)
        .groupBy("invoice_id")
        .agg(count("*").alias("holds"))
    )
    lines = materialize(
        lookup_join(tables.table(LINES_TABLE), hold_counts, "invoice_id", "inner")
    )
    bills = matched(tables.table("sm_bill"), lines.select("invoice_id"))
    held_tables = TableOverlay(
        tables,
        {LINES_TABLE: lines, "sm_bill": hide_partitioning(bills, ["invoice_id"])},
    )
    keys_by_purge = {
        "purge_lines_by_due_date": invoices.expired_invoices(held_tables, policy),
        **_get_cascaded_line_ids(held_tables, policy),
    }
    for purge, keys in keys_by_purge.items():
        lines = flag_matches(lines, keys, purge)
    delete_conditions = {purge: col(purge) for purge in keys_by_purge}
    delete_conditions["tier_invoice_lines"] = (
        invoices.line_retention_tier(policy) == "delete"
    )
    risk_structs = (
        struct(
            lit(purge).alias("purge_name"),
            "invoice_id",
            "holds",
            count("*").alias("line_count"),
            count_if(is_at_risk).alias("lines_at_risk"),
            F.sum(when(is_at_risk, col("amount"))).alias("amount_at_risk"),
        )
        for purge, is_at_risk in delete_conditions.items()
    )
    per_invoice = lines.groupBy("invoice_id", "holds").agg(
        array(*risk_structs).alias("risks")
    )
    return per_invoice.select(inline("risks")).filter("lines_at_risk > 0")
