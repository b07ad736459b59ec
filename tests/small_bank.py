"""Synthetic five-account banking dataset whose January results can be calculated by hand."""

from __future__ import annotations

from datetime import date, datetime

from bankmart import tables
from bankmart.periods import Period
from tests.helpers import jan

JANUARY = Period(jan(1), jan(31))
REPORT_DATE = date(2018, 2, 1)
ON_TIME_TIMESTAMP = datetime(2018, 1, 31, 23, 59, 59)

ROWS = {
    tables.ACCOUNTS: [
        (jan(1), jan(31), 1, "30102810000000000001", "А", 34, "810"),
        (jan(1), jan(31), 2, "30102840000000000002", "А", 35, "840"),
        (jan(1), jan(31), 3, "40702643000000000003", "П", 33, "643"),
        (jan(10), jan(31), 4, "40817978000000000004", "П", 44, "978"),
        (jan(1), jan(20), 5, "45201810000000000005", "А", 34, "810"),
    ],
    tables.SNAPSHOTS: [
        (JANUARY.eve, 1, 34, 1000),
        (JANUARY.eve, 2, 35, 10),
        (JANUARY.eve, 3, 33, 500),
        (JANUARY.eve, 5, 34, 200),
    ],
    tables.RATES: [
        (JANUARY.eve, jan(9), 35, "57.5"),
        (jan(10), jan(31), 35, "56.25"),
        (jan(1), None, 44, 70),
    ],
    tables.CHART: [
        {
            "ledger_account": ledger_account,
            "chapter": "А",
            "characteristic": characteristic,
            "start_date": date(2017, 1, 1),
        }
        for ledger_account, characteristic in [(30102, "А"), (40702, "П"), (40817, "П")]
    ],
    tables.POSTINGS: [
        (jan(9), 3, 1, 100, 100, ON_TIME_TIMESTAMP),
        (jan(9), 3, 2, 115, 2, ON_TIME_TIMESTAMP),
        (jan(10), 2, 99, 4, 225, ON_TIME_TIMESTAMP),
        (jan(15), 4, 1, 1, 70, ON_TIME_TIMESTAMP),
        (jan(31), 1, 3, 50, 50, ON_TIME_TIMESTAMP),
    ],
}

EXPECTED_TURNOVER = [
    (jan(9), 1, 0, 0, 100, 100),
    (jan(9), 2, 0, 0, 2, 115),
    (jan(9), 3, 215, 215, 0, 0),
    (jan(10), 2, 4, 225, 0, 0),
    (jan(10), 99, 0, 0, 225, 225),
    (jan(15), 1, 0, 0, 70, 70),
    (jan(15), 4, 1, 1, 0, 0),
    (jan(31), 1, 50, 50, 0, 0),
    (jan(31), 3, 0, 0, 50, 50),
]

EXPECTED_REPORT = [
    (
        jan(1),
        jan(31),
        "А",
        "30102",
        "А",
        1000,
        575,
        1575,
        170,
        115,
        285,
        50,
        225,
        275,
        1170,
        465,
        1635,
    ),
    (
        jan(1),
        jan(31),
        "А",
        "40702",
        "П",
        500,
        0,
        500,
        50,
        0,
        50,
        215,
        0,
        215,
        715,
        0,
        715,
    ),
    (
        jan(1),
        jan(31),
        None,
        "45201",
        None,
        200,
        0,
        200,
        0,
        0,
        0,
        0,
        0,
        0,
        None,
        None,
        None,
    ),
]
