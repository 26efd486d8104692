"""Cascade delete definitions for contacts and invoices.

Most references to a contact are polymorphic: the table that ``object_id`` points to depends on the
row's ``object_type_id``. No foreign key constraint covers them, so they are declared here.
"""

from __future__ import annotations

from dataclasses import dataclass

from shelflife.operators.links import ForeignKey
from shelflife.sources.schemas import (
    COMMUNITY_OBJECT_TYPE,
    CONTACT_OBJECT_TYPE,
    INVOICE_OBJECT_TYPE,
    SIDE_RECORD,
    TENANT_OBJECT_TYPE,
)


@dataclass(frozen=True)
class Cascade:
    """The foreign keys a purge follows and its delete steps, ordered with child tables first."""

    links: tuple[ForeignKey, ...]
    steps: tuple[tuple[str, ...], ...]

    @property
    def step_of(self) -> dict[str, int]:
        """Map each table name to its 1-based delete step."""
        return {
            table: step_number
            for step_number, step in enumerate(self.steps, 1)
            for table in step
        }

    @property
    def tables(self) -> list[str]:
        return list(self.step_of)


def _link_by_owner_type(*child_tables: str, where: str = "true") -> ForeignKey:
    return ForeignKey(child_tables, "object_id", "contact", where, own_type=True)


def _link_by_object_type(object_type: int, *child_tables: str) -> ForeignKey:
    return ForeignKey(
        child_tables, "object_id", "contact", f"object_type_id = {object_type}"
    )


def _link_by_contact_id(*child_tables: str) -> ForeignKey:
    return ForeignKey(child_tables, "contact_id", "contact")


def _link_by_parent_id(parent_table: str, *child_tables: str) -> ForeignKey:
    return ForeignKey(
        child_tables, "parent_id", parent_table, f"parent_table = '{parent_table}'"
    )


EMAIL_CONTENT_KINDS = ("email_attachment", "email_preview")
CONTACT_DETAILS = ("address", "phone", "note")
DIRECT_DEPENDENTS = (
    "bank",
    "subscription",
    "contact_batch",
    "contact_logical_unit",
    "customer_profile",
)

_INVOICE_LINES_LINK = ForeignKey(("invoice_detail",), "invoice_id", "invoice")
_TENANT_BILLS_LINK = ForeignKey(("sm_bill",), "tenant_id", "tenant")

INACTIVE_ACCOUNT = Cascade(
    links=(
        _link_by_object_type(
            CONTACT_OBJECT_TYPE, "email", "invoice", "address", "phone"
        ),
        _link_by_contact_id("tenant"),
        _link_by_parent_id("email", "email_attachment"),
        _INVOICE_LINES_LINK,
    ),
    steps=(
        ("email_attachment",),
        ("email",),
        ("invoice_detail",),
        ("invoice",),
        ("address",),
        ("phone",),
        ("tenant",),
        ("contact",),
    ),
)

STALE_ACCOUNT = Cascade(
    links=(
        _link_by_object_type(
            CONTACT_OBJECT_TYPE,
            "email",
            "tender",
            "invoice",
            "journal_entry",
            *CONTACT_DETAILS,
        ),
        _link_by_contact_id("tenant"),
        _link_by_parent_id("email", "email_attachment"),
        _link_by_parent_id("tender", "tender_detail"),
        _INVOICE_LINES_LINK,
        _TENANT_BILLS_LINK,
        _link_by_parent_id("sm_bill", "sm_bill_note"),
    ),
    steps=(
        ("email_attachment", "email"),
        ("tender_detail", "tender"),
        ("invoice_detail", "invoice"),
        ("journal_entry",),
        ("sm_bill_note", "sm_bill"),
        CONTACT_DETAILS,
        ("tenant",),
        ("contact",),
    ),
)

COMMUNITY = Cascade(
    links=(
        _link_by_object_type(COMMUNITY_OBJECT_TYPE, *CONTACT_DETAILS),
        _link_by_contact_id(*DIRECT_DEPENDENTS),
    ),
    steps=(CONTACT_DETAILS, DIRECT_DEPENDENTS, ("contact",)),
)

TENANT_CONTACT = Cascade(
    links=(
        _link_by_object_type(TENANT_OBJECT_TYPE, "email", *CONTACT_DETAILS),
        _link_by_contact_id(*DIRECT_DEPENDENTS),
        _link_by_parent_id("email", *EMAIL_CONTENT_KINDS),
    ),
    steps=(
        EMAIL_CONTENT_KINDS,
        ("email", *CONTACT_DETAILS),
        DIRECT_DEPENDENTS,
        ("contact",),
    ),
)

# Contacts of any type, with child rows matched on the contact's own object type.
# Community emails are retained.
ANY_CONTACT = Cascade(
    links=(
        _link_by_owner_type(*CONTACT_DETAILS),
        _link_by_owner_type(
            "email", where=f"object_type_id <> {COMMUNITY_OBJECT_TYPE}"
        ),
        _link_by_contact_id(*DIRECT_DEPENDENTS),
        _link_by_parent_id("email", *EMAIL_CONTENT_KINDS),
    ),
    steps=TENANT_CONTACT.steps,
)

FIVE_LEVELS = Cascade(
    links=(
        _link_by_object_type(CONTACT_OBJECT_TYPE, "email", "tenant", *CONTACT_DETAILS),
        _link_by_contact_id(*DIRECT_DEPENDENTS),
        _link_by_parent_id("email", *EMAIL_CONTENT_KINDS),
    ),
    steps=(
        (*EMAIL_CONTENT_KINDS, *CONTACT_DETAILS),
        ("email",),
        ("tenant",),
        DIRECT_DEPENDENTS,
        ("contact",),
    ),
)

# Rooted at the invoice rather than a contact: most addresses and emails belong directly to invoices.
INVOICE = Cascade(
    links=(
        ForeignKey(
            ("address", "email"),
            "object_id",
            "invoice",
            f"object_type_id = {INVOICE_OBJECT_TYPE}",
        ),
        ForeignKey(("invoice_detail", "sm_bill"), "invoice_id", "invoice"),
        ForeignKey(
            ("subscription_invoice_detail",), "invoice_detail_id", "invoice_detail"
        ),
        _link_by_parent_id("email", *EMAIL_CONTENT_KINDS, "email_tracking"),
        _link_by_parent_id("sm_bill", "sm_bill_note"),
    ),
    steps=(
        (
            *EMAIL_CONTENT_KINDS,
            "email_tracking",
            "sm_bill_note",
            "subscription_invoice_detail",
        ),
        ("address", "email", "invoice_detail", "sm_bill"),
        ("invoice",),
    ),
)

# All direct and transitive references to a contact, including those that no purge follows.
ALL_REFERENCES = (
    ForeignKey((SIDE_RECORD, "tenant"), "contact_id", "contact"),
    ForeignKey(
        (SIDE_RECORD, "tenant"),
        "object_id",
        "contact",
        f"object_type_id IN ({CONTACT_OBJECT_TYPE}, {COMMUNITY_OBJECT_TYPE}, {TENANT_OBJECT_TYPE})",
    ),
    ForeignKey(
        (SIDE_RECORD, "tenant"),
        "object_id",
        "invoice",
        f"object_type_id = {INVOICE_OBJECT_TYPE}",
    ),
    ForeignKey((SIDE_RECORD,), "parent_id", None),
    ForeignKey(("invoice_detail", "sm_bill"), "invoice_id", "invoice"),
    _TENANT_BILLS_LINK,
    ForeignKey(("subscription_invoice_detail",), "invoice_detail_id", "invoice_detail"),
)
