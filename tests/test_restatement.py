"""Test reloads and backdated corrections after a period close, and stored report validation. All files are synthetic."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from bankmart.jobs import close, loads, marts, reports, restatement
from bankmart.periods import Period
from bankmart.queries.controls import stale_turnover_days
from bankmart.tables import (
    ACCOUNTS,
    BALANCES,
    F101,
    F101_COPY,
    POSTING_EXTRACT,
    POSTINGS,
    RATES,
    SNAPSHOTS,
    Table,
)
from tests import small_bank
from tests.helpers import to_multiset, make_df, jan
from tests.small_bank import JANUARY, EXPECTED_REPORT, REPORT_DATE

BOOKED_POSTINGS = [row[:5] for row in small_bank.ROWS[POSTINGS]]


@pytest.fixture
def deliver(tmp_path_factory):
    def write_extract(table: Table, rows: list[tuple]) -> str:
        extract_dir = tmp_path_factory.mktemp("delivery")
        lines = (
            ";".join("" if value is None else str(value) for value in row)
            for row in [table.columns, *rows]
        )
        (extract_dir / f"{table.name}.csv").write_text(
            "\n".join(lines), encoding="utf-8"
        )
        return str(extract_dir)

    return write_extract


@pytest.fixture
def closed(bank):
    close.rebuild(bank, JANUARY, [REPORT_DATE])
    return bank


def test_reload_marks_changed_day_stale_until_restated(spark, bank, deliver):
    loads.load_detail_layer(
        bank, deliver(POSTING_EXTRACT, BOOKED_POSTINGS), [POSTING_EXTRACT]
    )
    close.rebuild(bank, JANUARY, [REPORT_DATE])
    loads.load_detail_layer(
        bank,
        deliver(POSTING_EXTRACT, [*BOOKED_POSTINGS, (jan(30), 99, 1, 7, 7)]),
        [POSTING_EXTRACT],
    )
    stale_df = stale_turnover_days(spark, bank.root).select(
        "oper_date", "missed_postings", "missed_accounts"
    )
    assert to_multiset(stale_df) == to_multiset([(jan(30), 1, 2)])
    assert to_multiset(
        marts.restate(bank, JANUARY, datetime(2018, 2, 1))
    ) == to_multiset([(jan(31), 1, 1170, 1177, 1170, 1177)])
    assert marts.stale_days(bank).isEmpty()


def test_reload_compares_by_value_and_is_idempotent(spark, bank, deliver):
    bank.append(POSTINGS, make_df(spark, POSTINGS, [(jan(20), 1, 1, None, 5)]))
    rows = [
        BOOKED_POSTINGS[1],
        (jan(9), 3, 1, 60, 60),
        (jan(9), 3, 1, 40, 40),
        (jan(10), 2, 99, "4.00", 225),
        BOOKED_POSTINGS[4],
    ]
    extract_dir = deliver(POSTING_EXTRACT, [*rows, (jan(20), 1, 1, 5, None)])
    expected = [
        (jan(9), 2, 3, 2, 1, 0),
        (jan(15), 1, 0, 0, 1, 2),
        (jan(20), 1, 1, 1, 1, 1),
    ]
    assert to_multiset(loads.reload_postings(bank, extract_dir)) == to_multiset(
        expected
    )
    assert loads.reload_postings(bank, extract_dir).isEmpty()


@pytest.mark.parametrize(
    ("table", "row", "last_kept_day", "closing_change"),
    [
        (
            RATES,
            (jan(10), jan(31), 35, 60, None),
            jan(9),
            ("30102", "changed", 1635, 1620),
        ),
        (
            ACCOUNTS,
            (jan(1), jan(31), *small_bank.ROWS[ACCOUNTS][4][2:]),
            jan(20),
            ("45201", "changed", None, 200),
        ),
        (
            ACCOUNTS,
            (jan(1), jan(20), 5, "45202", "А", 34, "810"),
            JANUARY.eve,
            ("45201", "removed", None, None),
        ),
        (
            SNAPSHOTS,
            (JANUARY.eve, 3, 33, 501),
            date.min,
            ("40702", "changed", 715, 716),
        ),
    ],
    ids=["rate", "later closing", "renumbering", "opening balance"],
)
def test_corrections_are_restated_from_first_affected_day(
    closed, deliver, table, row, last_kept_day, closing_change
):
    def get_files_by_day() -> dict[date, set[str]]:
        return {
            day: set(closed.read(BALANCES, [day]).inputFiles())
            for day in [JANUARY.eve, *JANUARY.days()]
        }

    files_before = get_files_by_day()
    changes = restatement.restate_corrections(
        closed, deliver(table, [row]), JANUARY, [REPORT_DATE]
    )
    assert closing_change in to_multiset(
        changes.filter("measure = 'balance_out_total'").drop(
            "from_date", "to_date", "measure"
        )
    )
    assert all(
        (files == files_before[day]) == (day <= last_kept_day)
        for day, files in get_files_by_day().items()
    )


def test_rerun_completes_restatement_that_failed_after_load(
    closed, deliver, monkeypatch
):
    def fail(*_) -> None:
        raise OSError("made-up failure")

    args = (
        closed,
        deliver(RATES, [(jan(10), jan(31), 35, 60, None)]),
        JANUARY,
        [REPORT_DATE],
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(restatement, "roll_forward", fail)
        restatement.restate_corrections(*args)
    assert restatement.restate_corrections(*args).count() == 4
    files_before = closed.read(BALANCES).inputFiles()
    assert (
        restatement.restate_corrections(*args).isEmpty()
        and closed.read(BALANCES).inputFiles() == files_before
    )


def test_f101_validation_reports_each_rule_violation(spark, bank):
    february = Period(REPORT_DATE, date(2018, 2, 28))
    february_row = (
        february.first,
        february.last,
        "В",
        "40702",
        "П",
        700,
        0,
        700,
        0,
        0,
        0,
        1,
        1,
        3,
        703,
        0,
        703,
    )
    bank.create(F101_COPY, make_df(spark, F101, [*EXPECTED_REPORT, february_row]))
    january_violations = [
        ("30102", "identity", -50),
        ("40702", "identity", -50),
        ("45201", "incomplete", None),
    ]
    february_violations = [
        ("40702", "chart", None),
        ("40702", "split", None),
        ("40702", "continuity", -15),
    ]
    for period, violations in [
        (None, january_violations + february_violations),
        (february, february_violations),
    ]:
        assert to_multiset(
            reports.check_f101(bank, F101_COPY, period).drop("from_date", "to_date")
        ) == to_multiset(violations)
