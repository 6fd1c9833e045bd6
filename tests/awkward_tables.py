"""Generate contact tables in which nearly every value is an edge case for some rule.

All names, addresses and numbers are synthetic, and malformed values are intentional.
"""

from __future__ import annotations

import math
import random
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from listwright.sources.contact_tables import SCHEMAS, table_path

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "float": pa.float32(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
TABLES_WITH_UNIQUE_IDS = ("business_contacts_supp", "crm_customers", "campaign_sends")
NON_NULL_COLUMNS = ("loaded_at", "fax_list", "campaign_id")

JUNK = [
    "",
    " ",
    "-",
    "NA",
    " NA ",
    "Na",
    "null",
    "NULL",
    "Null",
    "12345",
    " 42 ",
    "0000000000",
]
PHONES = [
    "",
    " ",
    "0000000000",
    "1111111111",
    "2147483647",
    "555010",
    "5550100001\n",
    "(555) 010-0001",
    "５" * 10,
]
EMAILS = [
    "",
    " ",
    "@",
    "a@b",
    "a@b.c",
    "noemail@signup.example",
    " NoEmail@Signup.Example",
    "p1@mail.example\n",
]
FREE_TEXT = [
    'a "quoted", comma',
    "two\nlines",
    "crlf\r\nend\r",
    "back\\slash\\",
    '"',
    '""',
    "#hash",
    "x" * 5000,
]
MISPLACED_PHONES = [
    "+1 (555) 010-0001",
    "555.010.0001",
    "555010000",
    "555010000123",
    "555-010-0001 x",
]
DAYS = [
    date(1970, 1, 1),
    date(1970, 1, 2),
    date(1964, 12, 31),
    date(1965, 1, 1),
    date(1980, 12, 31),
    date(1981, 1, 1),
]
DAYS += [
    date(1996, 12, 31),
    date(1997, 1, 1),
    date(2026, 3, 2),
    date(2026, 3, 3),
    date(2026, 6, 1),
    date(2026, 6, 2),
]
DAYS += [date(1, 1, 1), date(1582, 10, 10), date(9999, 12, 31)]
TIMES = [
    datetime(1970, 1, 1),
    datetime(1970, 1, 1, 23),
    datetime(2026, 2, 28, 23, 59, 59, 999999),
]
TIMES += [
    datetime(2026, 3, 1),
    datetime(2026, 3, 2, 23, 59, 59, 999999),
    datetime(2026, 3, 3),
]
TIMES += [
    datetime(2026, 3, 8, 2, 30),
    datetime(2026, 6, 1, 23, 59),
    datetime(2026, 6, 2),
]
AMOUNTS = [
    -2147483648,
    -1,
    0,
    1,
    2,
    999,
    1000,
    10**6 - 1,
    10**6,
    10**6 + 1,
    10**8,
    10**8 + 1,
    10**9,
    10**9 + 1,
]
AMOUNTS += [2147483647]
PROFILE_URL_PREFIX = "profiles.example/in/"

# Maps each column name to (typical values, edge-case values).
VALUES_BY_COLUMN = {
    "first_name": (
        ["Ann", " ANN ", "anne", "an", "nan", "Émil", "Дима"],
        [*JUNK, "FIRST_NAME", "ann\t", "a?n", "an😀"],
    ),
    "last_name": (["Lee", "LEE ", "leo", "le"], [*JUNK, "lee\xa0", "lée", "nlee"]),
    "zip5": (
        ["01234", "01234", " 01234 ", "55555"],
        ["00000", "00000", " 00000", "", " ", "0123", "01234-5678", "01234\n"],
    ),
    "email_address": (
        [f"p{n}@mail.example" for n in range(600)],
        [*EMAILS, " P1@Mail.Example ", "\tp2@mail.example"],
    ),
    "phone_number": (
        [f"055501{n:04}" for n in range(900)],
        [*PHONES, "PHONE", "phone_number", "abcdefghij"],
    ),
    "fax_number": ([f"055502{n:04}" for n in range(150)], PHONES),
    "phone": (["0555010001", "0555010002"], PHONES),
    "address": (
        ["1 Elm St", "1 ELM ST ", "2 Oak Rd"],
        [*JUNK, *FREE_TEXT, *MISPLACED_PHONES, "ADDRESS", "123456"],
    ),
    "contact_name": (["Ann Lee"], [*JUNK, *MISPLACED_PHONES]),
    "city": (["Elm City", "Oakton"], [*JUNK, "city", "CITY", " city"]),
    "county": (["Elm"], [*JUNK, "County"]),
    "county_name": (["Elm"], [*JUNK, "42\n"]),
    "state": (
        ["CA", "NY", "DE", "UT", "AE"],
        ["", "ca", "CA ", "CA\n", "06", "6", " 6", "all", "unknown", "a/b=c"],
    ),
    "gender": (["F", "M"], ["", "f", "M ", " Female", "MALE", "7"]),
    "ownrent": (["O", "R"], ["", "o", "H", " Own", "OWNER", "rent", "Renter ", "x"]),
    "home_owner_flag": (["H", "R"], ["", "U", "h", "H "]),
    "dnc": ([""], ["", "", "Y", " ", "-", "NA", "N"]),
    "donotcall": (["False"], ["True", "false", "False ", "0", ""]),
    "source": (["vendor_a", "vendor_a", "vendor_b"], ["", "Vendor_A"]),
    "domain": (
        [f"firm{n}.example" for n in range(90)],
        ["", " ", "FIRM1.EXAMPLE", "firm1.example "],
    ),
    "company_name": (
        ["Elm Co", "elm co", "Zeta"],
        [*JUNK, "0x4A6f", "a\\xc2\\xa0", "0X4A", "0x4", "\uffff", "😀"],
    ),
    "sic_code": (
        ["0099", "0111", "1799", "1800", "7372", "9999"],
        ["", "111", "111111", "12A4", "1234\n", "SIC_CODE", " "],
    ),
    "title_level": (
        ["C-Level", "C-Level", "VP", "Staff"],
        ["", "c-level", "HTTP://x\ny", "https://", "WWW.x", " www.x"],
    ),
    "profile_url": (
        [
            f"https://{PROFILE_URL_PREFIX}ann",
            f"HTTP://WWW.{PROFILE_URL_PREFIX.upper()}A|%",
        ],
        [
            "",
            f"https://{PROFILE_URL_PREFIX}",
            f"https://{PROFILE_URL_PREFIX}a b",
            f"https://{PROFILE_URL_PREFIX}a\n",
            f"https://{PROFILE_URL_PREFIX}é",
            f"https://x{PROFILE_URL_PREFIX}a",
        ],
    ),
    "net_worth_segment": (
        ["A", "G", "I"],
        ["", "g", "NET_WORTH", "net_worth", "net_worth_segment"],
    ),
    "credit_card": (["Y", "N"], ["", "y"]),
    "ethnic_code": (["K1"], ["", "Ethnic_Code"]),
    "fax_list": (["a", "b"], ["a"]),
    "latitude": (
        [36.0, 36.5, 37.25, 40.0, 40.125],
        [0.0, -0.0, 90.0, -90.0, 90.5, -33.0, 396.0, math.nan, math.inf],
    ),
    "longitude": (
        [-119.0, -118.5, -76.0, -76.25],
        [0.0, 0.0, 180.0, -180.0, 241.0, math.nan, -math.inf],
    ),
    "annual_revenue": (AMOUNTS, [10**12, 10**12 + 1]),
    "employee_count": (AMOUNTS, AMOUNTS),
    "hhincome": ([34_999, 35_000, 74_999, 75_000, 149_999, 150_000], AMOUNTS),
    "mortgage_amount": ([2147483647], [-2147483648]),
    "confidence_score": ([0.5, 0.8, 0.8, 0.9], [0.0, 0.49999, 0.79999, 1.0, math.nan]),
    "is_valid": ([1], [0, 2]),
    "mx_valid": ([1], [0, 2]),
    "dnf": ([0], [0, 1]),
    "mxcheck": ([1], [6, 10, -1]),
    "is_active": ([True], [False]),
    "campaign_id": ([1, 2, 3], [-1]),
    "recipient_id": (list(range(40)), [0]),
    "channel": (
        ["email", "email", "sms", "phone", "fax", "mail"],
        ["", " ", "EMAIL", "email", "fax"],
    ),
    "outcome": (["delivered", "bounced"], ["", "Bounced", "deferred", "complaint"]),
    "cost_cents": ([4, 65], AMOUNTS),
    "amount_cents": ([1, 999, 2500, -999], [-2147483648, 0, 2147483646, 2147483647]),
}
VALUES_BY_COLUMN["destination"] = (
    [
        value
        for name in ("email_address", "phone_number", "fax_number")
        for value in VALUES_BY_COLUMN[name][0][:20]
    ],
    [*EMAILS, *PHONES, " P1@Mail.Example ", " 0555010001"],
)
VALUES_BY_TYPE = {
    "string": (["A", "B", "b"], JUNK),
    "date": (DAYS, DAYS),
    "timestamp_ntz": (TIMES, TIMES),
}
# Lifestyle flags: one constant, one empty and one placeholder column. The rest use the defaults.
FLAG_VALUES = {
    "interest_001": ["Y"],
    "interest_002": ["", None],
    "interest_003": ["00000", "", None],
}
DEFAULT_FLAG_VALUES = ["Y", "y", "Y ", None, *[""] * 12]


def arrow_schema(name: str) -> pa.Schema:
    """Convert a table's declared schema to an Arrow schema."""
    columns = (column.split() for column in SCHEMAS[name].split(","))
    return pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in columns]
    )


def write_table(data_dir: Path, name: str, rows: list[dict]) -> str:
    """Write one table, filling omitted columns with null, and return the data directory."""
    pq.write_table(
        pa.Table.from_pylist(rows, arrow_schema(name)), table_path(str(data_dir), name)
    )
    return str(data_dir)


def write(data_dir: Path, rows: int, seed: int = 7) -> str:
    """Write all tables with approximately `rows` rows each and return the data directory."""
    rng = random.Random(seed)
    tables = {name: _rows(name, rows, rng) for name in SCHEMAS}
    # Copy some current phone records into the old version, either unchanged or with one value modified.
    for row in tables["consumer_phones"][::2]:
        column = rng.choice(["latitude", "dnc", "city"])
        modified_row = {**row, column: _random_value(column, "", rng)}
        other_rows = [
            old_row
            for old_row in tables["consumer_phones_v0"]
            if old_row["phone_id"] != row["phone_id"]
        ]
        tables["consumer_phones_v0"] = other_rows + rng.choice(
            [[row], [row, row], [modified_row], [row, modified_row]]
        )
    for name, table in tables.items():
        write_table(data_dir, name, table)
    return str(data_dir)


def _rows(name: str, num_rows: int, rng: random.Random) -> list[dict]:
    (id_column, id_type), *columns = (
        column.split() for column in SCHEMAS[name].split(",")
    )
    rows = []
    for index in range(num_rows):
        row_id = (
            index
            if name in TABLES_WITH_UNIQUE_IDS
            else rng.randrange(-num_rows // 4, 2 * num_rows)
        )
        row = {
            column: _random_value(column, data_type, rng)
            for column, data_type in columns
        }
        rows.append(
            {id_column: f"id-{row_id:x}" if id_type == "string" else row_id, **row}
        )
    return rows if name in TABLES_WITH_UNIQUE_IDS else rows + rows[: num_rows // 10]


def _random_value(column: str, data_type: str, rng: random.Random):
    if column.startswith("interest_"):
        return rng.choice(FLAG_VALUES.get(column, DEFAULT_FLAG_VALUES))
    typical_values, edge_cases = (
        VALUES_BY_COLUMN.get(column) or VALUES_BY_TYPE[data_type]
    )
    draw = rng.random()
    if draw < 0.06 and column not in NON_NULL_COLUMNS:
        return None
    return rng.choice(edge_cases if draw < 0.35 else typical_values)
