"""Turnover and balance mart queries: daily runs, backfills, restarts and restatements."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from bankmart.jobs import loads, marts
from bankmart.periods import ONE_DAY, Period
from bankmart.plans import balances
from bankmart.plans.turnover import build_account_turnover
from bankmart.queries.defaults import (
    JANUARY,
    JANUARY_CLOSED_AT,
    QUARTER,
    read,
    create_scratch_warehouse,
)
from bankmart.tables import (
    ACCOUNTS,
    BALANCES,
    POSTING_EXTRACT,
    POSTINGS,
    RATES,
    SNAPSHOTS,
    TURNOVER,
)

FIRST_WORKING_DAY = Period.of_day(date(2018, 1, 9))


def account_turnover_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored turnover for 9 January 2018, running the job twice to exercise idempotency."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    for _ in range(2):
        marts.fill_turnover(warehouse, FIRST_WORKING_DAY)
    return warehouse.read(TURNOVER)


def account_turnover_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill January 2018 in a single run and return the turnover mart."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    marts.fill_turnover(warehouse, JANUARY)
    return warehouse.read(TURNOVER)


def turnover_open_ended_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute turnover for every posting date, treating rates with no end date as still valid."""
    return build_account_turnover(
        *read(spark, data_dir, POSTINGS, ACCOUNTS, RATES), open_ended_rates=True
    )


def turnover_strict_key_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per booking day, what a strict turnover run stores and how many accounts make it refuse the day."""
    summary_df = marts.fill_turnover_strictly(create_scratch_warehouse(spark, data_dir))
    return summary_df.withColumnsRenamed(
        {"keys": "accounts", "clashing_keys": "clashing_accounts"}
    )


def turnover_rerun_after_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full turnover mart after reloading the postings and rerunning January."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    marts.fill_turnover(warehouse)
    loads.load_detail_layer(warehouse, data_dir, [POSTING_EXTRACT])
    marts.fill_turnover(warehouse, JANUARY)
    return warehouse.read(TURNOVER)


def opening_balance_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rouble balances for 31 December 2017, seeding the mart twice to exercise idempotency."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    for _ in range(2):
        marts.seed_balances(warehouse, JANUARY.eve)
    return warehouse.read(BALANCES)


def account_balance_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balances the daily job writes for 10 January 2018 after backfilling through the previous day."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    day = FIRST_WORKING_DAY.shifted(1)
    marts.backfill(warehouse, Period(JANUARY.first, day.eve))
    marts.fill_balances(warehouse, day)
    return warehouse.read(BALANCES).filter(day.holds("on_date"))


def account_balance_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill January 2018 and return the stored daily balances of every open account."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    marts.backfill(warehouse, JANUARY)
    return warehouse.read(BALANCES).filter(JANUARY.holds("on_date"))


def marts_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balances written by resuming January from the first incomplete day in the audit log."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    resume_date = (
        marts.first_unfinished_day(warehouse, JANUARY) or JANUARY.last + ONE_DAY
    )
    if resume_date > JANUARY.first:
        marts.backfill(warehouse, Period(JANUARY.first, resume_date - ONE_DAY))
    else:
        marts.seed_balances(warehouse, JANUARY.eve)
    resumed_period = marts.resume(warehouse, JANUARY)
    return warehouse.read(BALANCES).filter(
        resumed_period.holds("on_date") if resumed_period else lit(False)
    )


def late_postings_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate January for postings received after month-end close and return the changed balances."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    marts.backfill(warehouse, JANUARY, cut_off=JANUARY_CLOSED_AT)
    return marts.restate(warehouse, JANUARY, JANUARY_CLOSED_AT)


def dropped_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Q1 balances that are not carried forward because the account closes or its type becomes unknown."""
    postings, accounts, rates, snapshots = read(
        spark, data_dir, POSTINGS, ACCOUNTS, RATES, SNAPSHOTS
    )
    opening_balances = balances.build_opening_balances(snapshots, rates, QUARTER.eve)
    spans = balances.build_balance_spans(
        accounts,
        opening_balances,
        build_account_turnover(postings, accounts, rates, QUARTER),
        QUARTER,
    )
    return balances.dropped_balances(spans, opening_balances, QUARTER)


def _build_same_day_spans(
    spark: SparkSession, data_dir: str, account_columns: Sequence[str] = ()
) -> DataFrame:
    postings, accounts, rates, snapshots = read(
        spark, data_dir, POSTINGS, ACCOUNTS, RATES, SNAPSHOTS
    )
    opening_balances = balances.build_opening_balances(snapshots, rates, QUARTER.eve)
    turnover = build_account_turnover(postings, accounts, rates, QUARTER)
    return balances.build_balance_spans(
        accounts,
        opening_balances,
        turnover,
        QUARTER,
        same_day=True,
        account_columns=account_columns,
    )


def account_balance_same_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Q1 daily balances, with each balance including that day's turnover."""
    return balances.expand_daily_balances(_build_same_day_spans(spark, data_dir))


def average_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average, minimum and maximum same-day rouble balance per account and month in Q1."""
    return balances.compute_monthly_statistics(_build_same_day_spans(spark, data_dir))


def negative_balance_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the continuous periods in Q1 during which an account's same-day balance was negative."""
    return balances.find_negative_balance_periods(
        _build_same_day_spans(spark, data_dir)
    )


def currency_revaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalue Q1 foreign currency balances at each day's last known rate and compare them with book value."""
    spans = _build_same_day_spans(spark, data_dir, ["currency_rk", "currency_code"])
    return balances.revalue_balances(spans, *read(spark, data_dir, RATES))
