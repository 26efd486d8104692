"""Tests that combined cascade traversal and owner resolution match the individual cascades."""

from pyspark.sql.functions import col

from shelflife.operators.links import find_owned_rows, resolve_owners, find_path_to_root
from shelflife.operators.shared_walk import build_combined_cascade_ledger
from shelflife.rules import cascades
from shelflife.session import materialize
from tests.comparison import collect_sorted_rows

CASCADE_LINKS_BY_BIT = {
    1: cascades.STALE_ACCOUNT.links,
    2: cascades.ANY_CONTACT.links,
    4: cascades.FIVE_LEVELS.links,
}


def test_ledger_bitmask_matches_individual_cascades(tangled_warehouse):
    owners_df = tangled_warehouse.table("contact").select(
        "contact_id", "object_type_id"
    )
    owners_df = owners_df.withColumn("bits", col("contact_id") % 8)
    ledger_df = build_combined_cascade_ledger(
        tangled_warehouse, owners_df, CASCADE_LINKS_BY_BIT, materialize
    )
    ledger_rows = collect_sorted_rows(ledger_df, "table_name", "row_id", "bits")
    for bit, links in CASCADE_LINKS_BY_BIT.items():
        expected_df = find_owned_rows(
            tangled_warehouse, owners_df.filter(f"bits & {bit} > 0"), links
        )
        assert [row[:2] for row in ledger_rows if row[2] & bit] == collect_sorted_rows(
            expected_df, "table_name", "row_id"
        )


def test_resolve_owners_matches_top_down_traversal(tangled_warehouse):
    links = cascades.STALE_ACCOUNT.links
    path = find_path_to_root("sm_bill_note", links)
    assert [link.children for link in path] == [
        ("sm_bill_note",),
        ("sm_bill",),
        ("tenant",),
    ]
    assert find_path_to_root("invoice_detail", cascades.COMMUNITY.links) == ()
    all_owners_df = tangled_warehouse.spark.range(-9, 200).toDF("contact_id")
    notes_df = find_owned_rows(tangled_warehouse, all_owners_df, links).filter(
        "table_name = 'sm_bill_note'"
    )
    expected = collect_sorted_rows(notes_df, "row_id", "contact_id")
    assert (
        expected
        and collect_sorted_rows(resolve_owners(tangled_warehouse, path)) == expected
    )
