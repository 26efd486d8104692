"""Table schemas and schema validation for the billing export.

``side_record`` is a physical table that combines two dozen narrow source tables such as ``email``
and ``invoice``. Each is a logical table, called a *kind*, identified by ``source_table``. Wherever
this library accepts a table name, it also accepts the name of a kind.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, IntegralType, StructType

from shelflife.errors import InputError

SIDE_RECORD = "side_record"
DELETION_LOG = "deletion_log"
LINE_ARCHIVE = "invoice_detail_archive"
TRIAL_AUDIT_TRAIL = "purge_trail"

# Candidate date columns for an invoice line, in order of precedence.
LINE_DATE_COLUMNS = ("created_date", "updated_date", "invoice_date")

# Values of object_type_id, the discriminator for the polymorphic foreign key object_id.
CONTACT_OBJECT_TYPE = 1
COMMUNITY_OBJECT_TYPE = 49
INVOICE_OBJECT_TYPE = 71
TENANT_OBJECT_TYPE = 94

# Maps each object type to its owner table, for owners included in the export.
OWNER_TABLES = {
    1: "contact",
    2: "contact",
    5: "contact",
    41: "community_logical_unit",
    49: "contact",
    71: "invoice",
    94: "contact",
    110: "contact",
}

_SUBSCRIPTION_LINE_SCHEMA = """
    subscription_invoice_detail_id bigint, subscription_id bigint, invoice_detail_id bigint,
    invoice_id bigint, amount decimal(12,2), created_on timestamp_ntz, updated_on timestamp_ntz"""

# The first column of each table is its ID column.
TABLE_SCHEMAS = {
    "reading": """
        reading_id bigint, guid string, logical_unit_id bigint, reading_date timestamp_ntz,
        date_imported timestamp_ntz, reading_value decimal(12,2)""",
    "sm_usage": """
        sm_usage_id bigint, guid string, reading_id bigint, usage_amount decimal(12,2),
        created_on timestamp_ntz""",
    "contact": """
        contact_id bigint, contact_type_id int, object_type_id int, object_id bigint,
        company_name string, first_name string, last_name string, last_updated_on timestamp_ntz""",
    "tenant": """
        tenant_id bigint, contact_id bigint, object_type_id int, object_id bigint,
        from_date timestamp_ntz, to_date string""",
    "community_logical_unit": """
        logical_unit_id bigint, logical_unit_parent_id bigint, unit_name string,
        unit_attributes array<struct<attribute_type: string, val_integer: int>>""",
    SIDE_RECORD: """
        record_id bigint, source_table string, object_type_id int, object_id bigint,
        contact_id bigint, parent_table string, parent_id bigint, record_date timestamp_ntz,
        size_bytes bigint, body_text string""",
    "invoice_detail": """
        invoice_detail_id bigint, invoice_id bigint, object_type_id int, object_id bigint,
        amount decimal(12,2), created_date timestamp_ntz, updated_date timestamp_ntz,
        invoice_date timestamp_ntz""",
    "sm_bill": """
        sm_bill_id bigint, invoice_id bigint, tenant_id bigint, logical_unit_id bigint,
        payment_due_date string""",
    "subscription_invoice_detail": _SUBSCRIPTION_LINE_SCHEMA,
    "subscription_invoice_detail_1": _SUBSCRIPTION_LINE_SCHEMA,
    DELETION_LOG: """
        log_id bigint, table_name string, batch_start_id bigint, batch_end_id bigint,
        records_deleted int, deleted_at timestamp_ntz, execution_time_ms int""",
    "data_dictionary": """
        table_name string, column_name string, table_type string, referenced_table_name string,
        referenced_column_name string, data_bytes int, index_bytes int,
        codes array<struct<code: int, code_name: string>>""",
}

# Maps table names to their optional snapshots in the export, taken after a trial purge.
POST_TRIAL_TABLE_NAMES = {
    name: f"{name}_after" for name in ("contact", "community_logical_unit", SIDE_RECORD)
}
TRIAL_TABLE_SCHEMAS = {
    **{
        snapshot_name: TABLE_SCHEMAS[name]
        for name, snapshot_name in POST_TRIAL_TABLE_NAMES.items()
    },
    TRIAL_AUDIT_TRAIL: "trail_id bigint, table_name string, row_id bigint, deleted_at timestamp_ntz",
}
DECLARED_SCHEMAS = {
    **TABLE_SCHEMAS,
    **TRIAL_TABLE_SCHEMAS,
    LINE_ARCHIVE: TABLE_SCHEMAS["invoice_detail"],
}


@cache
def schema_of(table: str) -> StructType:
    """Return the declared schema of a physical table."""
    return StructType.fromDDL(DECLARED_SCHEMAS[table])


def get_physical_table(name: str) -> str:
    """Return the name of the physical table that stores a table or kind."""
    return name if name in DECLARED_SCHEMAS else SIDE_RECORD


def id_column(name: str) -> str:
    """Return the name of the ID column of a table or kind."""
    return DECLARED_SCHEMAS[get_physical_table(name)].split()[0]


def key_columns(table: str) -> list[str]:
    """Return the primary key columns of a physical table. IDs are not unique across kinds."""
    return ["source_table", "record_id"] if table == SIDE_RECORD else [id_column(table)]


def group_by_physical_table(names: Iterable[str]) -> dict[str, list[str]]:
    """Group tables and kinds by physical table, so that each is scanned only once."""
    groups: dict[str, list[str]] = {}
    for name in names:
        groups.setdefault(get_physical_table(name), []).append(name)
    return groups


def _is_convertible(actual_type: DataType, expected_type: DataType) -> bool:
    if isinstance(expected_type, IntegralType):
        return isinstance(actual_type, IntegralType)
    return (actual_type.typeName(), expected_type.typeName()) == (
        "timestamp",
        "timestamp_ntz",
    )


def enforce_schema(table: str, df: DataFrame) -> DataFrame:
    """Cast ``df`` to the declared types, or raise an error listing all missing or mistyped columns.

    Reading with the declared schema instead would fill a missing column with nulls, and a null
    billing reference makes a reading deletable. Extra columns are kept, so purges preserve them.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    errors, casts = [], {}
    for field in schema_of(table):
        name = field.name
        expected_type = field.dataType.simpleString()
        if name not in actual_types:
            errors.append(f"{name} is missing")
        elif actual_types[name].simpleString() == expected_type:
            continue
        elif _is_convertible(actual_types[name], field.dataType):
            casts[name] = col(name).cast(expected_type)
        else:
            errors.append(
                f"{name} is {actual_types[name].simpleString()}, not {expected_type}"
            )
    if errors:
        raise InputError(f"table {table}: {'; '.join(errors)}")
    return df.withColumns(casts) if casts else df
