"""Generate a small random banking dataset with a high rate of edge cases.

All data is synthetic, including the deliberately corrupted CSV text. Values are drawn from small
pools, so overlapping versions, key collisions and duplicate rows are common.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql.types import DateType, DecimalType, StringType

from bankmart import tables
from bankmart.tables import ColumnBinding, Table

ACCOUNT_IDS = [-7, 0, 1001, 1002, *range(10**10, 10**10 + 16), 2**63 - 1]
VERSION_DATES = [
    None,
    date(2023, 1, 1),
    date(2023, 1, 1),
    date(2023, 3, 15),
    date(2023, 5, 2),
    date(2023, 8, 11),
]
END_DATES = [
    None,
    date(2022, 1, 1),
    date(2023, 3, 14),
    date(2023, 6, 30),
    date(2023, 8, 10),
    date.max,
]
NAMES = [
    None,
    "",
    "Auto",
    "Auto",
    "auto",
    "Auto ",
    "Café",
    "Café",
    "two\nlines",
    "\U0001f3e0",
    "Ａ",
]
AMOUNTS = [
    None,
    *map(
        Decimal,
        ["0", "0.01", "100", "100", "100", "25000.5", "700000", "1234567890.12345678"],
    ),
]
CODES = ["643", "810", "840"]
NUMBERS = [
    "30102810",
    "30102840",
    "40702810",
    "40817978",
    "01234810",
    "1234",
    "",
    'a;"b',
    "x\ny",
]

VALID_FIELD_VALUES = {
    "date": [
        "2018-01-09",
        "09.01.2018",
        " 2018-01-10 ",
        "2017-12-31",
        "2018-01-01",
        "2023-01-01",
        "2023-08-11",
    ],
    "integer": ["1001", "+1001", " 1002", "0", "-7", "00010", "3", "4", "5"],
    "decimal": ["1.0", "1.00", "57.123456785", " 3 ", "+0.5", "1." + "4" * 60],
    "text": ["А", "П", "8", " ", ";", ",", '"', "\n", "\U0001f3e0"],
}
EDGE_CASE_FIELD_VALUES = [
    *[
        "",
        "NULL",
        "NA",
        "null ",
        " ",
        "x" * 200,
        "1e3",
        "1.",
        ".5",
        "1,5",
        "-1",
        "0",
        "-0.000000001",
        "0.000000004",
    ],
    *[
        "2018-02-30",
        "2018-1-9",
        "0000-01-01",
        "31.13.2018",
        "2018-01-09T00",
        "\t1",
        "1\n",
        "١",
        "2147483648",
    ],
    *["9223372036854775808", "999999.999999995", "9" * 16, "9" * 50],
]


def generate_edge_case_tables(seed: int) -> dict[Table, list[tuple]]:
    """Generate rows for every exported table, enforcing only the declared keys, rules and required columns."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_date(min_offset: int = -20, max_offset: int = 100) -> date:
        return date(2018, 1, 1) + timedelta(rng.randint(min_offset, max_offset))

    def random_date_range() -> tuple[date, date]:
        start = random_date(-40)
        return start, choice(
            [
                date.max,
                *(start + timedelta(days) for days in (-3, 0, 1, 5, 12, 30, 60, 120)),
            ]
        )

    def make_posting() -> tuple:
        posting_date = choice(
            [
                random_date(-3, 92),
                random_date(-3, 35),
                date(2018, 1, 9),
                date(2018, 3, 11),
            ]
        )
        time_offset = timedelta(
            days=choice([0, 0, 0, -1, 30]),
            seconds=choice([7200, 7200, 7500, 7800, 8100.000001, 86399.5]),
        )
        payer, payee = (
            choice([1001, choice(ACCOUNT_IDS[:8]), choice(ACCOUNT_IDS)])
            for _ in range(2)
        )
        return (
            posting_date,
            payee,
            payer,
            choice(AMOUNTS),
            choice(AMOUNTS),
            datetime.combine(posting_date, datetime.min.time()) + time_offset,
        )

    def make_chart_row() -> tuple:
        start, end = random_date_range()
        values = {
            "chapter": choice([None, "", "А", ";"]),
            "section_number": choice([None, 1, 2]),
            "ledger1_account": choice([None, 301, 407]),
            "ledger_account": choice([30102, 40702, 40817, 1234, 99999]),
            "ledger_account_name": choice(NAMES),
            "characteristic": choice([None, "А", "П", "A"]),
            "start_date": start,
            "end_date": choice([None, end]),
        }
        return tuple(values.get(name) for name in tables.CHART.columns)

    def random_id(limit: int) -> int | None:
        return choice([None, 1, 1, *range(limit)])

    def make_deal() -> tuple:
        terms = (
            choice(NAMES),
            choice(NAMES),
            choice(AMOUNTS),
            random_id(2),
            random_id(60),
            random_id(150),
            choice(VERSION_DATES),
        )
        classification = random_id(2), random_id(4), choice([None, "CARD", "card"])
        return (
            random_id(25),
            *terms,
            *classification,
            choice(VERSION_DATES),
            choice(END_DATES),
        )

    def make_holiday() -> tuple:
        start, planned_end, actual_end, deadline = (
            choice([None, *(random_date(1826, 1900) for _ in range(3))])
            for _ in range(4)
        )
        flag = choice([None, True, False])
        effective_dates = choice(VERSION_DATES), choice(END_DATES)
        return (
            random_id(30),
            choice([None, "MEDICAL"]),
            start,
            planned_end,
            actual_end,
            flag,
            deadline,
            *effective_dates,
        )

    def make_product() -> tuple:
        return random_id(3), choice(NAMES), choice(VERSION_DATES), choice(END_DATES)

    def make_log_record(index: int) -> tuple:
        timestamp = datetime(2018, 3, 11) + timedelta(
            seconds=choice([0, 0.7, 3600, 7200.2, 9000, 11000, 10**6, -(10**7)])
        )
        job = choice(["fill_account_turnover_f", "fill_account_balance_f"])
        message = choice(
            [
                None,
                "target date: 2018-1-9",
                "target date: 2018-03-11",
                *[f"target date: {random_date(0, 4)}"] * 5,
            ]
        )
        status = choice(["STARTED", "COMPLETED", "LOST"])
        return (
            3 * index,
            timestamp,
            "CALL PROCEDURE",
            job,
            choice(["ds", "dm"]),
            status,
            message,
        )

    def generate_with_duplicates(make_row, count: int) -> list[tuple]:
        rows = [make_row() for _ in range(count)]
        return rows + rng.choices(rows, k=count // 5) + rows[:1] * (count // 10)

    def with_nullable_end(bounds: tuple[date, date]) -> tuple:
        return bounds[0], choice([None, bounds[1], bounds[1]])

    rows_by_table = {
        tables.POSTINGS: generate_with_duplicates(make_posting, 500),
        tables.ACCOUNTS: [
            (
                *random_date_range(),
                choice(ACCOUNT_IDS[1:]),
                choice(NUMBERS),
                choice("ААППA "),
                choice([1, 3, 4, 5]),
                choice(CODES),
            )
            for _ in range(110)
        ],
        tables.RATES: [
            (
                *with_nullable_end(random_date_range()),
                choice([3, 4]),
                choice([None, Decimal("1.23456789"), Decimal("57.5")]),
                None,
            )
            for _ in range(24)
        ],
        tables.CURRENCIES: [
            (
                choice([1, 3]),
                *with_nullable_end(random_date_range()),
                None,
                choice([None, "USD", "RUB"]),
            )
            for _ in range(8)
        ],
        tables.CHART: [make_chart_row() for _ in range(7)],
        tables.SNAPSHOTS: [
            (
                choice([random_date(-1, -1), random_date(8, 8), random_date()]),
                choice(ACCOUNT_IDS),
                choice([None, 3, 4, 9]),
                choice(AMOUNTS),
            )
            for _ in range(110)
        ],
        tables.DEALS: generate_with_duplicates(make_deal, 120),
        tables.HOLIDAYS: generate_with_duplicates(make_holiday, 120),
        tables.PRODUCTS: generate_with_duplicates(make_product, 50),
        tables.AUDIT_LOG: [make_log_record(index) for index in range(150)],
        tables.DELIVERY: [
            (file_no, table.name, 2 * line_index - 5, line)
            for table in tables.ALL_EXTRACTS
            for file_no in range(-1, 30)
            for line_index, line in enumerate(_generate_edge_case_file(rng, table))
        ]
        + [(1, "unknown_table", 1, "a;b")],
    }
    rows_by_table[tables.STAGED_PRODUCTS] = rows_by_table[tables.PRODUCTS][5:] + [
        make_product() for _ in range(5)
    ]
    return {
        table: _deduplicate_by_key(table, rows) for table, rows in rows_by_table.items()
    }


def _deduplicate_by_key(table: Table, rows: list[tuple]) -> list[tuple]:
    key_indices = [table.columns.index(name) for name in table.key]
    return (
        list({tuple(row[index] for index in key_indices): row for row in rows}.values())
        if key_indices
        else rows
    )


def _generate_edge_case_file(rng: random.Random, table: Table) -> list[str]:
    """Generate the lines of a short CSV file that is invalid about half of the time."""
    separator, fields = table.file_format.separator, list(table.fields)
    if table.file_format.binding is not ColumnBinding.POSITION:
        fields = [
            field
            for field in fields
            if rng.random() > (0.02 if field.required else 0.25)
        ] or fields
        rng.shuffle(fields)

    def format_csv_field(text: str) -> str:
        must_quote = any(char in text for char in (separator, '"', "\n"))
        return (
            '"' + text.replace('"', '""') + '"'
            if must_quote or rng.random() < 0.2
            else text
        )

    def random_value(field: tables.Field) -> str:
        if rng.random() < 0.1 / len(fields):
            return format_csv_field(rng.choice(EDGE_CASE_FIELD_VALUES))
        if not field.required and rng.random() < 0.15:
            return ""
        type_name = {DateType: "date", DecimalType: "decimal", StringType: "text"}.get(
            type(field.type), "integer"
        )
        return format_csv_field(rng.choice(VALID_FIELD_VALUES[type_name]))

    def maybe_corrupt(line: str) -> str:
        corrupt_lines = [
            '"' + line,
            line + '"',
            line + separator,
            line.rpartition(separator)[0],
            line + separator + line,
            "",
        ]
        return rng.choice(corrupt_lines) if rng.random() < 0.06 else line

    header = separator.join(
        format_csv_field(rng.choice([field.name] * 9 + [field.name.upper()]))
        for field in fields
    )
    body = [separator.join(map(random_value, fields)) for _ in range(rng.randint(0, 5))]
    return [
        maybe_corrupt(line) for line in (header, *body, *body[: rng.choice([0, 0, 1])])
    ]
