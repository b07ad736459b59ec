"""Tests for controls and posting analyses using synthetic rows with hand-calculated expected results."""

from __future__ import annotations

from datetime import date

import pytest

from bankmart.periods import Period
from bankmart.plans import controls, f101, postings
from bankmart.tables import ACCOUNTS, F101, POSTINGS, RATES, SNAPSHOTS
from tests import small_bank
from tests.helpers import to_multiset, make_df, jan, write_dump
from tests.small_bank import ON_TIME_TIMESTAMP, EXPECTED_REPORT


@pytest.fixture(scope="module")
def small_bank_dir(tmp_path_factory) -> str:
    return write_dump(tmp_path_factory.mktemp("small_bank"), small_bank.ROWS)


def test_snapshot_reconciliation_reports_match_break_or_unknown(spark, bank):
    later_snapshots_df = make_df(
        spark,
        SNAPSHOTS,
        [(jan(15), 1, 34, 1170), (jan(15), 3, 33, 700), (jan(15), 5, 34, None)],
    )
    result_df = controls.reconcile_snapshots(
        bank.read(SNAPSHOTS).union(later_snapshots_df),
        bank.read(POSTINGS),
        bank.read(ACCOUNTS),
    )
    expected = [(1, 170, 0, "match"), (3, -215, -15, "break"), (5, 0, None, "unknown")]
    assert to_multiset(result_df.drop("on_date", "previous_date")) == to_multiset(
        expected
    )


def test_dormancy_ends_at_posting_account_closure_or_period_end(bank):
    result_df = controls.find_dormant_periods(
        bank.read(ACCOUNTS), bank.read(POSTINGS), Period(jan(1), jan(31)), min_days=20
    )
    expected = [
        (2, jan(11), jan(31), 21, False),
        (3, jan(10), jan(30), 21, True),
        (5, jan(1), jan(20), 20, False),
    ]
    assert to_multiset(result_df) == to_multiset(expected)


def test_reversals_match_one_to_one_in_date_order(spark):
    originals = [(jan(day), 2, 1, 7, 5) for day in (1, 4, 9)]
    reversals = [(jan(day), 1, 2, 5, 7) for day in (2, 3)]
    result_df = postings.match_reversals(
        make_df(spark, POSTINGS, [*originals, *reversals, (jan(5), 1, 2, 7, 5)])
    )
    assert to_multiset(result_df) == to_multiset(
        [(1, 2, 5, 7, 1, jan(1), jan(2)), (1, 2, 5, 7, 2, jan(4), jan(3))]
    )


def test_systematic_sample_selects_posting_at_each_sampling_point(bank):
    result_df = postings.systematic_sample(
        *map(bank.read, (POSTINGS, ACCOUNTS, RATES)), first_point=110, interval=110
    )
    assert to_multiset(result_df) == to_multiset(
        [
            (jan(9), 2, 3, 115, 215, 1),
            (jan(10), 99, 2, 225, 440, 3),
            (jan(31), 3, 1, 50, 560, 1),
        ]
    )


def test_period_breaks_include_changed_missing_and_new_opening_balances(spark):
    def make_row(
        from_day: int, to_day: int, ledger_account: str, **amounts: int
    ) -> dict:
        return {
            "from_date": jan(from_day),
            "to_date": jan(to_day),
            "ledger_account": ledger_account,
            **amounts,
        }

    closing_rows = [
        make_row(1, 9, name, balance_out_total=10) for name in ("same", "moved", "gone")
    ]
    opening_rows = [
        make_row(10, 19, name, balance_in_total=amount)
        for name, amount in [("same", 10), ("moved", 12), ("new", 3)]
    ]
    expected = [
        (jan(10), "moved", 10, 12, 2),
        (jan(10), "gone", 10, None, -10),
        (jan(10), "new", None, 3, 3),
    ]
    assert to_multiset(
        f101.find_period_breaks(make_df(spark, F101, closing_rows + opening_rows))
    ) == to_multiset(expected)
