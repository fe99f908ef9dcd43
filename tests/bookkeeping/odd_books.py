"""Small bookkeeping tables covering the edge cases that the source allows. All data is synthetic.

Values are drawn from short lists, so ties, nulls, duplicates, cycles and orphaned foreign keys are common.
Commit timestamps fall on and immediately around the boundaries at which jobs split a feed.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
NUMBER = pa.int64()
TIME = pa.timestamp("us")
DAY = pa.date32()
MONEY = pa.decimal128(18, 2)

OFFSETS = [
    timedelta(hours=hours, microseconds=micros)
    for hours in (-1, 0, 1, 2, 26, 218)
    for micros in (-1, 0, 0, 1)
]
TIMES = [
    datetime(2024, month, 1) + offset for month in range(1, 8) for offset in OFFSETS
]
DAYS = [date(2024, month, day) for month in (3, 4, 5, 6) for day in (1, 30)]
UNITS = [f"u{number}" for number in range(30)] + ["U1", "", "é/"]
TENANTS = [
    "alder_dbo",
    "alder_dbo",
    "birch_dbo",
    "hazel_dbo",
    "willow_dbo",
    "odd /{name}*'",
]
AMOUNTS = [
    Decimal(text) for text in ("0", "-3.50", "10", "10", "99.99", "9999999999999999.99")
]
NAMES = ["Ana", "ana", " Ana  Rosa ", "", "  ", "Zoë", "a b", "\tTab", "NULL"]
EMAILS = [
    "a@x.test",
    " A@X.test",
    "none@mail.invalid",
    "no-at",
    "a@@x",
    "a b@x",
    "@x",
    "",
]
EMAILS += [f"p{number}@x.test" for number in range(20)]
BIRTHS = [
    "1980-02-29",
    "1981-02-29",
    "31/12/1999",
    "1/2/2000",
    "1899-12-31",
    "0000-00-00",
    "1990-01-01\n",
    "junk",
]

INVOICE = {
    "status": (
        TEXT,
        ["draft", "draft", " Open", "open", "PAID ", "", " ", "lost", "all", "deleted"],
    ),
    "amount": (MONEY, AMOUNTS),
    "person_id": (NUMBER, [1] * 15 + list(range(45))),
    "unit_guid": (TEXT, [*UNITS, "unknown"]),
    "issued_at": (
        TIME,
        [*TIMES, datetime(1970, 1, 1), datetime(2000, 1, 1), datetime(2099, 1, 1)],
    ),
    "note": (TEXT, ["", "line\nbreak", "'quoted'", "NULL"]),
    "channel": (TEXT, ["web", "desk"]),
    "updated_at": (TIME, TIMES[::9]),
}
PERSON = {
    "surname": (TEXT, NAMES),
    "given_name": (TEXT, NAMES[:3]),
    "unit_guid": (TEXT, [*UNITS[:6], "unknown"]),
    "email": (TEXT, EMAILS),
    "card_no": (TEXT, ["", " ", "a@x.test", *map(str, range(25))]),
    "birth_text": (TEXT, BIRTHS),
    "is_active": (pa.bool_(), [True, True, True, False]),
    "updated_at": (TIME, TIMES),
}
UNIT = {
    "title": (TEXT, NAMES),
    "kind": (TEXT, ["office", "depot", "", "all", "unknown"]),
    "parent_guid": (TEXT, [*UNITS, "unknown"]),
}
INSTALLMENT = {
    "due_on": (DAY, DAYS),
    "amount": (MONEY, AMOUNTS),
    "pay_method": (TEXT, ["card", "cash", ""]),
    "paid_on": (DAY, [*DAYS, None, None]),
}
VOUCHER = {
    "account_code": (TEXT, ["100", " 100", ""]),
    "amount": (MONEY, AMOUNTS),
    "person_id": INVOICE["person_id"],
    "booked_on": (DAY, DAYS),
    "memo": INVOICE["note"],
}
TARGET = {
    "person_id": INVOICE["person_id"],
    "surname": PERSON["surname"],
    "status": INVOICE["status"],
    "amount": INVOICE["amount"],
    "updated_at": INVOICE["updated_at"],
    "review_mark": (TEXT, ["hold", "Hold", "checked"]),
}
BOOLEAN_FLAG = {
    "_deleted": (pa.bool_(), [False] * 8 + [True]),
    "_synced": (TIME, TIMES),
}
NUMERIC_FLAG = {"_deleted": (pa.int8(), [0] * 8 + [1]), "_synced": (TIME, TIMES)}
COMMIT = {
    "_change_type": (
        TEXT,
        ["insert"] * 3 + ["update_preimage", "update_postimage"] * 4 + ["delete"],
    ),
    "_commit_version": (NUMBER, range(8)),
}
INVOICE_KEY = {"invoice_id": (NUMBER, [*range(120), *[0, 1, 2] * 10])}
VOUCHER_KEY = {"voucher_id": (NUMBER, range(15)), "schema_name": (TEXT, TENANTS)}
INSTALLMENT_KEY = {
    "invoice_id": (NUMBER, [*range(0, 140, 3), *[0, 1, 2] * 20]),
    "installment_no": (NUMBER, range(4)),
}

FED_KEYS = [
    ("ledger", "invoice", "invoice_id", "bigint"),
    ("ledger", "person", "person_id", "bigint"),
    ("ledger", "unit", "unit_guid", "uniqueidentifier"),
    ("ledger", "installment", "invoice_id", "bigint"),
    ("ledger", "installment", "installment_no", "bigint"),
    ("books", "voucher", "voucher_id", "bigint"),
]
OTHER_TABLES = [f"t{number}" for number in range(25)]


def _table(
    rng: random.Random,
    size: int,
    keys: dict,
    nullable: dict,
    required: dict | None = None,
) -> pa.Table:
    """Generate up to ``size`` random rows, unique on ``keys``. Each column maps to a type and candidate values."""
    specs = keys | nullable | (required or {})
    rows = {}
    for _ in range(size):
        row = {name: rng.choice(values) for name, (_, values) in specs.items()}
        rows[tuple(row[name] for name in keys)] = row | {
            name: None for name in nullable if rng.random() < 0.12
        }
    return pa.Table.from_pylist(
        list(rows.values()),
        pa.schema({name: dtype for name, (dtype, _) in specs.items()}),
    )


def _feed(rng: random.Random, size: int, keys: dict, values: dict) -> pa.Table:
    rows = _table(
        rng, size, keys | COMMIT, values, {"_commit_timestamp": (TIME, TIMES)}
    )
    with_duplicates = pa.concat_tables([rows, rows.slice(0, size // 6)])
    return with_duplicates.select([*keys, *values, *COMMIT, "_commit_timestamp"])


def _generate_metadata(rng: random.Random) -> dict[str, pa.Table]:
    key_specs = {
        "database_name": (TEXT, ["ledger", "books"]),
        "schema_name": (TEXT, ["dbo", "dbo", "hist"]),
        "table_name": (TEXT, OTHER_TABLES),
        "column_name": (TEXT, ["id", "ID", "code", "Code", "éa", "z"]),
    }
    attribute_specs = {
        "column_no": (pa.int32(), range(3)),
        "column_type": (TEXT, ["int", "INT", "bigint", "uniqueidentifier"]),
        "is_pk": (TEXT, ["PK", "pk", "0", "0", ""]),
        "fk_ref": (TEXT, [*OTHER_TABLES, " t1 ", "T2", "gone", *["", "  "] * 12]),
        "destination_schema": (TEXT, ["NULL", "archive"]),
    }
    entries = _table(rng, 350, key_specs, attribute_specs)
    pk_rows = [
        (database, "dbo", table, key, 1, dtype, "PK", None, "NULL")
        for database, table, key, dtype in FED_KEYS
    ]
    listing = [
        ("ledger_dbo", name)
        for name in ("invoice", "person", "unit", "installment", "connector_log", "t1")
    ]
    listing += [
        (schema, name)
        for schema in [*sorted(set(TENANTS)), "empty_dbo"]
        for name in ("voucher", "t2", "x")
    ]
    tags = [
        (schema, "product", "books")
        for schema in ("alder_dbo", "hazel_dbo", TENANTS[-1], "empty_dbo", "unlisted")
    ]
    tags += [
        ("ledger_dbo", "product", "ledger"),
        ("birch_dbo", "product", "Books"),
        ("willow_dbo", "product", None),
    ]

    def to_table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
        return pa.Table.from_arrays(list(zip(*rows, strict=True)), schema=schema)

    return {
        "data_dictionary": pa.concat_tables(
            [entries, entries.slice(0, 30), to_table(pk_rows, entries.schema)]
        ),
        "table_listing": to_table(
            listing, pa.schema({"table_schema": TEXT, "table_name": TEXT})
        ),
        "schema_tags": to_table(
            tags, pa.schema({"schema_name": TEXT, "tag_name": TEXT, "tag_value": TEXT})
        ),
    }


def write_edge_case_tables(output_dir: Path, seed: int, scale: int = 1) -> str:
    """Write all landing tables. At scale 0, only the catalog metadata tables have rows."""
    rng = random.Random(seed)
    report_keys = {
        "catalog_name": (TEXT, ["area_1", "area_3", "Area_2"]),
        "report_name": (TEXT, ["first", "second"]),
        "nome_schema": (TEXT, ["dbo"]),
        "nome_table": (TEXT, ["a", "b"]),
        "written_at": (TIME, TIMES),
    }
    counts = dict.fromkeys(
        ["qtd_raw", "qtd_bronze"], (pa.int32(), [0, 5, 5, 5, 2**31 - 1, -5])
    )
    event = {
        "ts": (TIME, TIMES),
        "user_id": (NUMBER, [1, 2]),
        "event_type": (TEXT, ["view"]),
    }
    event |= {"value": (pa.float64(), [0.5]), "props": (TEXT, ["{}"])}
    tables = _generate_metadata(rng) | {
        "invoice_feed": _feed(rng, 700 * scale, INVOICE_KEY, INVOICE | BOOLEAN_FLAG),
        "person_feed": _feed(
            rng, 300 * scale, {"person_id": (NUMBER, range(40))}, PERSON | NUMERIC_FLAG
        ),
        "unit_feed": _feed(
            rng, 200 * scale, {"unit_guid": (TEXT, UNITS)}, UNIT | BOOLEAN_FLAG
        ),
        "installment_feed": _feed(
            rng, 400 * scale, INSTALLMENT_KEY, INSTALLMENT | NUMERIC_FLAG
        ),
        "voucher_feed": _feed(rng, 400 * scale, VOUCHER_KEY, VOUCHER | BOOLEAN_FLAG),
        "invoice_reload": _table(
            rng,
            150 * scale,
            {"invoice_id": (NUMBER, range(140))},
            INVOICE | BOOLEAN_FLAG,
        ),
        "voucher_reload": _table(rng, 90 * scale, VOUCHER_KEY, VOUCHER | BOOLEAN_FLAG),
        "invoice_target": _table(
            rng, 120 * scale, {"invoice_id": (NUMBER, range(160))}, TARGET
        ),
        "audit_reports": _table(rng, 400 * scale, report_keys, counts),
        "events": pa.concat_tables(
            [_table(rng, 20 * scale, {"event_id": (NUMBER, range(20))}, event)] * 2
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
