from __future__ import annotations

import random
from datetime import datetime
from decimal import Decimal

import pytest

from bankmart.jobs import close, marts
from bankmart.jobs.marts import CalculationRules
from bankmart.periods import ONE_DAY, Period
from bankmart.plans.balances import build_balance_spans, expand_daily_balances
from bankmart.plans.runs import compute_run_durations
from bankmart.plans.turnover import build_account_turnover
from bankmart.tables import (
    ACCOUNTS,
    AUDIT_LOG,
    BALANCES,
    F101,
    POSTINGS,
    RATES,
    SNAPSHOTS,
    TURNOVER,
)
from tests import small_bank
from tests.helpers import to_multiset, make_df, jan
from tests.small_bank import JANUARY

OVERLAPPING_ACCOUNT_VERSION = (
    jan(9),
    jan(9),
    2,
    "30102810000000000002",
    "А",
    34,
    "810",
)


def test_fills_turnover_for_full_month(bank):
    assert marts.fill_turnover(bank, JANUARY) == len(small_bank.EXPECTED_TURNOVER)
    assert to_multiset(bank.read(TURNOVER)) == to_multiset(small_bank.EXPECTED_TURNOVER)


def test_open_ended_rate_applies_when_enabled(bank):
    marts.fill_turnover(
        bank, Period.of_day(jan(15)), CalculationRules(open_ended_rates=True)
    )
    assert (jan(15), 4, 1, 70, 0, 0) in to_multiset(bank.read(TURNOVER))


def test_turnover_is_converted_and_rounded_to_eight_decimals_after_aggregation(spark):
    postings = make_df(spark, POSTINGS, [(jan(9), 1, 1, "0.005", "0.00000002")] * 2)
    accounts = make_df(spark, ACCOUNTS, [(jan(1), jan(31), 1, "30102", "А", 35, "840")])
    rates = make_df(spark, RATES, [(jan(1), jan(31), 35, "1.23456789")])
    (row,) = build_account_turnover(postings, accounts, rates).collect()
    assert (row.credit_amount_rub, row.debet_amount_rub) == (
        Decimal("0.01234568"),
        Decimal("0.00000005"),
    )


@pytest.mark.parametrize(
    ("same_day", "closing"),
    [
        (False, [(1, 1170, 1170), (2, 8, 465), (3, 715, 715), (4, 1, 1)]),
        (True, [(1, 1120, 1120), (2, 8, 465), (3, 665, 665), (4, 1, 1)]),
    ],
)
def test_closing_balances(bank, same_day, closing):
    marts.backfill(bank, JANUARY, CalculationRules(same_day=same_day))
    assert to_multiset(bank.read(BALANCES, [jan(31)]).drop("on_date")) == to_multiset(
        closing
    )


@pytest.mark.parametrize("same_day", [False, True])
def test_running_balances_match_day_by_day_calculation(spark, same_day):
    rng = random.Random(7)
    period = Period(jan(5), jan(20))
    account_ids = range(400)
    versions = {
        (account, jan(start)): (
            jan(min(max(start + rng.randint(-1, 12), 1), 31)),
            rng.choice("ААППA"),
        )
        for account in account_ids
        for start in rng.sample(range(1, 22), rng.randint(0, 6))
    }
    net_turnover = {
        (account, jan(day)): rng.randint(-9, 9)
        for account in account_ids
        for day in range(2, 23)
        if rng.random() < 0.4
    }
    opening_balances = {
        (account, period.eve): rng.choice([None, 100])
        for account in account_ids
        if rng.random() < 0.7
    }

    expected = dict(opening_balances)
    for day in period.days():
        effective_types = {
            account: account_type
            for (account, start), (end, account_type) in sorted(versions.items())
            if start <= day <= end
        }
        for account, account_type in effective_types.items():
            prev_day_key = (account, day - ONE_DAY)
            net_change = (
                net_turnover.get((account, day), 0)
                if same_day
                else net_turnover.get(prev_day_key, 0) * (prev_day_key in expected)
            )
            sign = {"А": 1, "П": -1}.get(account_type)
            expected[account, day] = (
                sign and (expected.get(prev_day_key) or 0) + sign * net_change
            )

    def to_balance_rows(balances: dict) -> list[tuple]:
        return [
            (day, account, amount, amount and 2 * amount)
            for (account, day), amount in balances.items()
        ]

    spans = build_balance_spans(
        make_df(
            spark,
            ACCOUNTS,
            [
                (start, end, account, "", account_type)
                for (account, start), (end, account_type) in versions.items()
            ],
        ),
        make_df(spark, BALANCES, to_balance_rows(opening_balances)),
        make_df(
            spark,
            TURNOVER,
            [
                (day, account, 9, 18, 9 + net, 18 + 2 * net)
                for (account, day), net in net_turnover.items()
            ],
        ),
        period,
        same_day,
    )
    assert to_multiset(expand_daily_balances(spans)) == to_multiset(
        row for row in to_balance_rows(expected) if row[0] >= period.first
    )


def test_incremental_runs_match_full_backfill(bank):
    marts.backfill(bank, Period(jan(1), jan(8)))
    for day in (9, 10, 11):
        marts.roll_forward(bank, Period.of_day(jan(day)))
    incremental_balances = to_multiset(bank.read(BALANCES))
    marts.backfill(bank, Period(jan(1), jan(11)))
    assert to_multiset(bank.read(BALANCES)) == incremental_balances


def test_warns_when_previous_day_balances_are_missing(bank, caplog):
    marts.backfill(bank, Period.of_day(jan(1)))
    assert "no balances are stored" not in caplog.text
    marts.fill_balances(bank, Period.of_day(jan(3)))
    assert "no balances are stored for 2018-01-02" in caplog.text


def test_subsequent_backfill_prefers_mart_balances_over_snapshot(spark, bank):
    bank.append(SNAPSHOTS, make_df(spark, SNAPSHOTS, [(jan(9), 1, 34, 77777)]))
    marts.backfill(bank, Period(jan(1), jan(9)))
    marts.backfill(bank, Period(jan(10), jan(31)))
    account_balances = bank.read(BALANCES, [jan(9), jan(31)]).filter("account_rk = 1")
    assert to_multiset(account_balances) == to_multiset(
        [(jan(9), 1, 1000, 1000), (jan(31), 1, 1170, 1170)]
    )


def test_falls_back_to_snapshot_when_mart_ends_before_opening_date(spark, bank):
    bank.create(BALANCES, make_df(spark, BALANCES, [(JANUARY.eve - ONE_DAY, 1, 5, 5)]))
    close.rebuild(bank, JANUARY, [small_bank.REPORT_DATE])
    assert to_multiset(bank.read(F101)) == to_multiset(small_bank.EXPECTED_REPORT)


def test_rerun_clears_stale_partitions_only_within_period(spark, bank):
    marts.fill_turnover(bank, JANUARY)
    bank.replace(
        POSTINGS,
        make_df(spark, POSTINGS, [(jan(10), 1, 1, 5, 5), (jan(31), 1, 1, 5, 5)]),
    )
    marts.fill_turnover(bank, Period(jan(9), jan(15)))
    assert to_multiset(bank.read(TURNOVER)) == to_multiset(
        [(jan(10), 1, 5, 5, 5, 5), *small_bank.EXPECTED_TURNOVER[-2:]]
    )


def test_reports_overlapping_versions_and_uses_latest(spark, bank):
    bank.append(ACCOUNTS, make_df(spark, ACCOUNTS, [OVERLAPPING_ACCOUNT_VERSION]))
    marts.fill_turnover(bank, JANUARY)
    account_turnover = bank.read(TURNOVER).filter("account_rk = 2")
    assert to_multiset(account_turnover) == to_multiset(
        [(jan(9), 2, 0, 0, 2, 2), (jan(10), 2, 4, 225, 0, 0)]
    )
    overlaps = bank.findings(f"overlapping_versions/{TURNOVER.name}").drop("run")
    assert to_multiset(overlaps) == to_multiset([(ACCOUNTS.name, 2, jan(9), jan(9))])


def test_strict_run_leaves_rejected_partition_unchanged(spark, bank):
    marts.fill_turnover(bank, Period.of_day(jan(9)))
    bank.append(ACCOUNTS, make_df(spark, ACCOUNTS, [OVERLAPPING_ACCOUNT_VERSION]))
    run_summary = marts.fill_turnover_strictly(bank, Period(jan(9), jan(11)))
    assert to_multiset(run_summary) == to_multiset(
        [(jan(9), 3, 1, 3), (jan(10), 2, 0, 2), (jan(11), 0, 0, 0)]
    )
    assert to_multiset(bank.read(TURNOVER)) == to_multiset(
        small_bank.EXPECTED_TURNOVER[:5]
    )
    assert to_multiset(
        bank.findings(f"clashing_keys/{TURNOVER.name}").drop("run")
    ) == to_multiset([(jan(9), 2)])


def test_failed_run_preserves_partition_and_is_not_logged_as_completed(spark, bank):
    period = Period.of_day(jan(9))
    marts.fill_turnover(bank, period)
    bank.append(POSTINGS, make_df(spark, POSTINGS, [(jan(9), 2, 1, "9" * 15, 1)]))
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        marts.fill_turnover(bank, period)
    assert to_multiset(bank.read(TURNOVER)) == to_multiset(
        small_bank.EXPECTED_TURNOVER[:3]
    )
    calls = (
        bank.read(AUDIT_LOG).filter("event = 'CALL PROCEDURE'").orderBy("id").collect()
    )
    assert [row.status for row in calls] == ["STARTED", "COMPLETED", "STARTED"]
    assert {(row.object_name, row.value) for row in calls} == {
        ("fill_account_turnover_f", "target date: 2018-01-09")
    }


def test_multi_day_run_logs_one_completed_run_per_day(bank):
    marts.fill_turnover(bank, Period(jan(9), jan(11)))
    audit_log = bank.read(AUDIT_LOG).filter("event = 'CALL PROCEDURE'")
    days = [f"target date: {jan(n)}" for n in (9, 10, 11)]
    entries = [(row.value, row.status) for row in audit_log.orderBy("id").collect()]
    assert entries == [
        (day, status) for day in days for status in ("STARTED", "COMPLETED")
    ]
    assert (
        sorted(row.result for row in compute_run_durations(audit_log).collect()) == days
    )


def test_resume_completes_interrupted_run_and_is_idempotent(bank):
    marts.backfill(bank, Period(jan(1), jan(9)))
    marts.fill_turnover(bank, Period(jan(10), jan(12)))
    existing_files = set(bank.read(BALANCES).inputFiles())
    assert marts.resume(bank, JANUARY) == Period(jan(10), jan(31))
    assert marts.resume(bank, JANUARY) is None
    assert existing_files < set(bank.read(BALANCES).inputFiles())
    resumed_balances = to_multiset(bank.read(BALANCES))
    marts.backfill(bank, JANUARY)
    assert to_multiset(bank.read(BALANCES)) == resumed_balances


def test_restatement_starts_at_first_day_with_late_postings(spark, bank):
    closed_at = datetime(2018, 2, 1)
    bank.append(POSTINGS, make_df(spark, POSTINGS, [(jan(30), 99, 1, 7, 7, closed_at)]))
    marts.backfill(bank, JANUARY, cut_off=closed_at)
    unaffected_files = set(
        bank.read(BALANCES, Period(jan(1), jan(29)).days()).inputFiles()
    )
    assert to_multiset(marts.restate(bank, JANUARY, closed_at)) == to_multiset(
        [(jan(31), 1, 1170, 1177, 1170, 1177)]
    )
    assert unaffected_files < set(bank.read(BALANCES).inputFiles())
