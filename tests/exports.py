"""Build small exports for tests. All names, text and corrupt dates are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shelflife.sources.schemas import (
    POST_TRIAL_TABLE_NAMES,
    TABLE_SCHEMAS,
    TRIAL_TABLE_SCHEMAS,
    id_column,
    schema_of,
)

OLD_TIMESTAMP = datetime(2012, 3, 4, 5, 6, 7)
RECENT_TIMESTAMP = datetime(2025, 6, 7, 8, 9, 10)

SIDE_RECORD_KINDS = (
    *("invoice", "tender", "journal_entry", "email", "address", "phone", "note"),
    *(
        "bank",
        "subscription",
        "customer_profile",
        "contact_batch",
        "contact_logical_unit",
    ),
    *(
        "email_attachment",
        "email_preview",
        "email_tracking",
        "tender_detail",
        "batch_detail",
    ),
    *(
        "sm_bill_note",
        "invoice_legal_hold",
        "batch",
        "log",
        "token",
        "api_response",
        "audit_log",
    ),
)
_DEFAULT_PARENT_TABLES = {
    "invoice": "journal_entry",
    "contact_batch": "batch",
    "batch_detail": "batch",
    "email_attachment": "email",
    "email_preview": "email",
    "tender_detail": "tender",
    "sm_bill_note": "sm_bill",
    "invoice_legal_hold": "invoice",
}
_INVALID_DATE_STRINGS = (
    *(
        "0000-00-00 00:00:00",
        "0000-01-01 00:00:00",
        "2017-02-30 00:00:00",
        "2016-00-00 00:00:00",
    ),
    *(
        "2015-01-01",
        "2015-1-1 0:0:0",
        " 2015-01-01 00:00:00",
        "2015-01-01 00:00:00\n",
        "",
    ),
    *(
        "2015-01-01T00:00:00",
        "2015-01-01 24:00:00",
        "2015-01-01 23:59:60",
        "２０15-01-01 00:00:00",
    ),
)
_EXTREME_DATE_STRINGS = (
    *(
        "0001-01-01 00:00:00",
        "1582-10-10 00:00:00",
        "1899-12-31 23:59:59",
        "1900-01-01 00:00:00",
    ),
    *(
        "1990-01-01 00:00:00",
        "2030-01-01 00:00:00",
        "2030-01-01 00:00:01",
        "9999-12-31 23:59:59",
    ),
)
_EDGE_CASE_STRINGS = (
    "",
    " padded ",
    'say "hi",\nthen\r\ngo',
    "Ünï 苑 🙂",
    "null",
    "\\N\t\x00",
    "x" * 70_000,
)


def write_rows(path: Path, table: str, rows: Iterable[dict]) -> None:
    """Write one Parquet file of a table; columns missing from a row are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema_of(table))), path
    )


def write_export(folder: Path, **tables: Iterable[dict]) -> str:
    """Write a complete export; omitted tables are empty."""
    assert tables.keys() <= TABLE_SCHEMAS.keys() | TRIAL_TABLE_SCHEMAS.keys()
    for name in TABLE_SCHEMAS | TRIAL_TABLE_SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def side(kind: str, record_id: int, **columns) -> dict:
    """Build a ``side_record`` row."""
    return {"source_table": kind, "record_id": record_id, **columns}


class _RandomValueGenerator:
    """Draws values from small domains, so id collisions, dangling ids and cycles are common."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def one_of(self, *choices):
        return None if self.random.random() < 0.1 else self.random.choice(choices)

    def id_below(self, limit: int):
        return self.one_of(*range(-2, limit + 2))

    def time(self, years=range(2010, 2026)):
        year = self.random.choice(years)
        cutoff = datetime(year, self.random.choice((5, 6, 7, 8, 8, 8)), 1)
        microsecond = timedelta(microseconds=1)
        random_time = datetime(year, 1, 1) + timedelta(
            seconds=self.random.randrange(365 * 86400)
        )
        # A leap day, and a time that falls in New York's daylight saving gap.
        edge_case = self.random.choice(
            (datetime(2016, 2, 29, 12), datetime(2021, 3, 14, 2, 30))
        )
        return self.one_of(cutoff, cutoff - microsecond, *[random_time] * 5, edge_case)

    def date_text(self):
        timestamp = self.time((*range(2010, 2019), *range(2010, 2027)))
        valid = timestamp and f"{timestamp:%Y-%m-%d %H:%M:%S}"
        invalid, extreme = map(
            self.random.choice, (_INVALID_DATE_STRINGS, _EXTREME_DATE_STRINGS)
        )
        return self.one_of(*[valid] * 5, invalid, extreme)

    def money(self):
        amounts = ("0.00", "-5.25", "0.01", "33.33", "10000.00", "10000.01")
        return self.one_of(*map(Decimal, amounts))

    def guid(self):
        number = self.random.randrange(150)
        return self.one_of(*[f"ab-{number}"] * 4, f"AB-{number}", f"ab-{number} ", "")

    def owner(self) -> dict:
        object_type = self.one_of(1, 1, 1, 94, 94, 49, 49, 71, 5, 999)
        return {"object_type_id": object_type, "object_id": self.id_below(120)}

    def subscription_line(self, line_id: int) -> dict:
        return {
            "subscription_invoice_detail_id": line_id,
            "subscription_id": self.id_below(2),
            "invoice_detail_id": self.id_below(150),
            "invoice_id": self.id_below(12),
            "amount": self.money(),
            "created_on": self.one_of(self.time(), self.time(), datetime(1900, 1, 1)),
            "updated_on": self.one_of(OLD_TIMESTAMP, RECENT_TIMESTAMP),
        }


def generate_random_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all tables with only an export's guarantees: unique ids, a few non-null columns."""
    gen = _RandomValueGenerator(seed)
    main_rows = [gen.subscription_line(n) for n in range(80)]
    copy_rows = [
        gen.subscription_line(gen.random.randrange(70, 110)) for _ in range(90)
    ]
    for row in gen.random.choices(main_rows + copy_rows, k=80):
        column = gen.random.choice(list(row)[1:])
        copy_rows.append(
            {**row, column: gen.one_of(row[column], gen.subscription_line(0)[column])}
        )
    tables = {
        "reading": [
            {
                "reading_id": n * 250 - 500 + n % 2,
                "guid": gen.guid(),
                "logical_unit_id": gen.id_below(10),
                "reading_date": gen.time((1970, 2021, 2022, 2023, 2023, 2099)),
                "date_imported": gen.time(
                    (2021, 2022) if n < 120 else (2022, 2023, 2023, 2025)
                ),
                "reading_value": gen.money(),
            }
            for n in range(300)
        ],
        "sm_usage": [
            {
                "sm_usage_id": n,
                "guid": gen.guid(),
                "reading_id": gen.one_of(gen.random.randrange(200) * 250),
                "created_on": gen.time((2023, 2025, 2025)),
            }
            for n in range(60 + 70 * (seed % 3))
        ],
        "contact": [
            {
                "contact_id": n,
                "contact_type_id": gen.one_of(1, 2, 3, 3, 3, 9),
                **gen.owner(),
                "company_name": gen.one_of(
                    "ZY Elm", "zy", "zY-Oak", " ZY Ash", "Lazy", "Z", ""
                ),
                "first_name": gen.one_of(*_EDGE_CASE_STRINGS[:-1]),
                "last_updated_on": gen.time(range(2010, 2021)),
            }
            for n in range(120)
        ],
        "tenant": [
            {
                "tenant_id": n,
                "contact_id": gen.id_below(120),
                **gen.owner(),
                "to_date": gen.date_text(),
            }
            for n in range(160)
        ],
        "community_logical_unit": [_generate_logical_unit(gen, n) for n in range(120)],
        "side_record": [
            _generate_side_record(gen, kind, n)
            for kind in SIDE_RECORD_KINDS
            for n in range(60)
        ],
        "invoice_detail": [
            {
                "invoice_detail_id": n,
                "invoice_id": gen.id_below(65),
                **gen.owner(),
                "amount": gen.money(),
                "created_date": gen.one_of(None, gen.time(), gen.time()),
                "updated_date": gen.one_of(None, gen.time(range(2017, 2026))),
                "invoice_date": gen.one_of(None, gen.time()),
            }
            for n in range(150)
        ],
        "sm_bill": [
            {
                "sm_bill_id": n,
                "invoice_id": gen.id_below(65),
                "tenant_id": gen.id_below(160),
                "payment_due_date": gen.date_text(),
            }
            for n in range(120)
        ],
        "subscription_invoice_detail": main_rows,
        "subscription_invoice_detail_1": copy_rows,
        "deletion_log": [_generate_log_entry(gen, n) for n in range(120)],
        "data_dictionary": _generate_data_dictionary(gen),
    }
    return tables | _generate_faulty_trial(gen, tables)


def _generate_faulty_trial(
    gen: _RandomValueGenerator, tables: dict[str, list[dict]]
) -> dict[str, list[dict]]:
    """Randomly drop, duplicate, re-key and modify rows, and generate an equally faulty log."""
    trial_tables, log_entries = {}, [
        ("not_exported", 1),
        ("side_record", 1),
        ("Contact", 1),
    ]
    for name, trial_name in POST_TRIAL_TABLE_NAMES.items():
        id_col, rows, trial_tables[trial_name] = id_column(name), tables[name], []
        for row in rows:
            kind = row.get("source_table", name)
            column = gen.random.choice(
                [c for c in row if c not in (id_col, "source_table")]
            )
            modified = {**row, column: gen.random.choice(rows)[column]}
            rekeyed = {**row, id_col: row[id_col] + 1000}
            outcomes = (
                [row],
                [],
                [modified],
                [row, row],
                [row, modified],
                [rekeyed],
                [row, rekeyed, rekeyed],
            )
            output_rows = (
                gen.random.choices(outcomes, (20, 5, 2, 1, 1, 1, 1))[0]
                if kind != "token"
                else []
            )
            trial_tables[trial_name] += output_rows
            num_entries = gen.random.choices(
                (0, 1, 2), (20, 1, 1) if output_rows else (1, 5, 1)
            )[0]
            log_entries += [
                (kind, gen.random.choice([*output_rows, row])[id_col])
            ] * num_entries
    purge_trail = [
        dict(trail_id=n, table_name=name, row_id=row_id)
        for n, (name, row_id) in enumerate(log_entries)
    ]
    return {**trial_tables, "purge_trail": purge_trail}


def _generate_logical_unit(gen: _RandomValueGenerator, unit_id: int) -> dict:
    def generate_attribute() -> dict:
        name = gen.one_of("Legal Hold", "LEGAL hold", "Legal Hold ", "Pets")
        return {"attribute_type": name, "val_integer": gen.one_of(0, 1)}

    return {
        "logical_unit_id": unit_id,
        "logical_unit_parent_id": gen.one_of(
            None,
            *[unit_id - 1] * 6,
            unit_id + gen.random.randrange(4),
            gen.id_below(130),
        ),
        "unit_attributes": gen.one_of(
            [],
            [],
            [generate_attribute()],
            [None, generate_attribute(), generate_attribute()],
        ),
    }


def _generate_side_record(
    gen: _RandomValueGenerator, kind: str, record_id: int
) -> dict:
    random_parent = gen.random.choice(
        (*SIDE_RECORD_KINDS, "contact", "tenant", "invoice_detail", "Email")
    )
    return side(
        kind,
        record_id,
        **gen.owner(),
        contact_id=gen.one_of(None, gen.id_below(120)),
        parent_table=gen.one_of(*[_DEFAULT_PARENT_TABLES.get(kind)] * 3, random_parent),
        parent_id=gen.id_below(60),
        record_date=gen.time((2025,) if kind == "audit_log" else range(2010, 2027)),
        size_bytes=gen.one_of(0, 7, 2**33),
        body_text=gen.one_of(
            "invoice_detail",
            "Invoice_Detail",
            _EDGE_CASE_STRINGS[record_id % len(_EDGE_CASE_STRINGS)],
        ),
    )


def _generate_log_entry(gen: _RandomValueGenerator, log_id: int) -> dict:
    table = gen.random.choice(
        ("reading", "reading", "Reading", "email", "invoice_detail")
    )
    id_step = 250 if table.lower() == "reading" else 1
    start_id = gen.random.randrange(-2, 50) * id_step + 1
    recent_time = datetime(2025, 7, 31, 23) + timedelta(
        seconds=gen.random.randrange(9) * 400.25
    )
    return {
        "log_id": log_id,
        "table_name": table,
        "batch_start_id": start_id,
        "batch_end_id": start_id
        - 1
        + id_step * gen.random.choice((-2, 0, 1, 1, 1, 2, 5)),
        "records_deleted": 900 if log_id % 40 == 0 else gen.random.randrange(10),
        "deleted_at": gen.one_of(recent_time, gen.time()),
        "execution_time_ms": gen.one_of(
            7 if table == "email" else gen.random.randrange(99)
        ),
    }


def _generate_data_dictionary(gen: _RandomValueGenerator) -> list[dict]:
    tables = (
        "contact_type",
        "object",
        "Contact",
        "email",
        "é",
        *TABLE_SCHEMAS,
        *"abcdefgh",
    )
    columns = ("contact_type_id", "object_type_id", "object_id", "Other_id", "valid")
    code_names = ("Client", "Closed", "VENDOR", "Suspended Site", "Contact")
    return [
        {
            "table_name": table,
            "column_name": column,
            "table_type": "VIEW" if table == "h" or column == "valid" else "BASE TABLE",
            "referenced_table_name": gen.one_of(
                *[None] * 70, *tables, "contact", "elsewhere"
            ),
            "data_bytes": gen.one_of(4, 8, 70_000),
            "index_bytes": gen.one_of(0, 16),
            "codes": [
                gen.one_of(
                    {
                        "code": gen.one_of(1, 2, 3, 4, 49),
                        "code_name": gen.one_of(*code_names),
                    }
                )
                for _ in range(9)
            ],
        }
        for table in tables
        for column in columns
        if table in ("contact_type", "object") or gen.random.random() < 0.9
    ]
