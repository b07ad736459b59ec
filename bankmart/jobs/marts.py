"""Jobs that populate the turnover and balance marts.

Each job processes a whole period in one query plan, overwrites only that period's days, and is idempotent.
When account or rate versions overlap, the version with the latest start date is used and the overlap is
saved under ``findings/overlapping_versions``.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from bankmart.functions.money import shuffle_with_compact_amounts
from bankmart.jobs.gate import overwrite_conflict_free_partitions
from bankmart.operators.merge import union_with_label
from bankmart.operators.sizes import (
    is_within_broadcast_threshold,
    aggregation_settings_scope,
    sized_to_read,
    estimate_sort_tasks,
)
from bankmart.operators.temporal import repartition_by_date_bucket
from bankmart.periods import ONE_DAY, Period
from bankmart.plans import balances, runs, turnover
from bankmart.plans.controls import find_overlaps
from bankmart.plans.dimensions import account_spans, rate_spans
from bankmart.plans.postings import get_booking_days
from bankmart.session import alongside, run_concurrently
from bankmart.sources import audit
from bankmart.sources.scratch import ScratchFolder
from bankmart.sources.warehouse import Warehouse
from bankmart.tables import (
    ACCOUNTS,
    AUDIT_LOG,
    BALANCES,
    POSTINGS,
    RATES,
    RELOADS,
    SNAPSHOTS,
    TURNOVER,
    Table,
)

log = logging.getLogger(__name__)

# Days of a mart written by each task. An inactive account is shuffled once per date bucket of this size.
DAYS_PER_TASK = 8


@dataclass(frozen=True)
class CalculationRules:
    """Overrides for the bank's default calculation rules.

    ``same_day``: a day's balance includes that day's turnover, not the previous day's.
    ``open_ended_rates``: a rate without an end date stays valid instead of being ignored.
    """

    same_day: bool = False
    open_ended_rates: bool = False


DEFAULT_RULES = CalculationRules()


def fill_turnover(
    warehouse: Warehouse,
    period: Period | None = None,
    rules: CalculationRules = DEFAULT_RULES,
    cut_off: datetime | None = None,
) -> int:
    """Overwrite the turnover for ``period``, or for every booking day, and return the number of rows written.

    Postings received at or after ``cut_off``, if given, are left for a later ``restate``.
    """
    postings = warehouse.read(POSTINGS, period and period.days())
    if cut_off:
        postings = postings.filter(~_received_since(cut_off))
    days = period.days() if period else get_booking_days(postings)
    if not days:
        return 0
    accounts = warehouse.read(ACCOUNTS)
    rates = warehouse.read(RATES)
    # If the rates are too large to broadcast, the join's shuffle discards the partitioning by date.
    is_grouped = period is not None and is_within_broadcast_threshold(rates)
    with aggregation_settings_scope(postings, turnover.LEGS_PER_POSTING), sized_to_read(
        accounts
    ):
        turnover_df = turnover.build_account_turnover(
            postings, accounts, rates, period, rules.open_ended_rates, DAYS_PER_TASK
        )
        with (
            audit.audited_run(
                warehouse, audit.FILL_TURNOVER, _build_partition_targets(days).values()
            ),
            _report_overlaps(
                warehouse, TURNOVER, Period.spanning(days), [ACCOUNTS, RATES]
            ),
        ):
            return warehouse.replace_slices(
                TURNOVER, turnover_df, _build_partition_targets(days), is_grouped
            )


def fill_turnover_strictly(
    warehouse: Warehouse, period: Period | None = None
) -> DataFrame:
    """Overwrite daily turnover, skipping days on which an account with postings or its rate has overlapping versions."""
    postings = warehouse.read(POSTINGS, period and period.days())
    accounts = warehouse.read(ACCOUNTS)
    rates = warehouse.read(RATES)
    flagged_df = turnover.with_conflict_flag(
        turnover.build_account_turnover(postings, accounts, rates, period),
        accounts,
        rates,
        period,
    )
    days = period.days() if period else get_booking_days(postings)
    return overwrite_conflict_free_partitions(
        warehouse, audit.FILL_TURNOVER, flagged_df, _build_partition_targets(days)
    )


def seed_balances(
    warehouse: Warehouse, day: date, rules: CalculationRules = DEFAULT_RULES
) -> int:
    """Seed the balance mart from the source system's snapshot for ``day`` and return the number of rows written."""
    snapshot = warehouse.read(SNAPSHOTS, [day])
    opening_df = balances.build_opening_balances(
        snapshot, warehouse.read(RATES), day, rules.open_ended_rates
    )
    with _report_overlaps(warehouse, BALANCES, Period.of_day(day), [RATES]):
        return warehouse.replace_slices(BALANCES, opening_df, [(day,)])


def fill_balances(
    warehouse: Warehouse, period: Period, rules: CalculationRules = DEFAULT_RULES
) -> int:
    """Roll the preceding day's stored balances forward through ``period`` and return the number of rows written."""
    days = period.days()
    accounts = warehouse.read(ACCOUNTS)
    opening_df = warehouse.read(BALANCES, [period.eve])
    turnover_df = warehouse.read(TURNOVER, [period.eve, *days])
    if not opening_df.inputFiles():
        log.warning(
            "no balances are stored for %s, so every account starts from 0", period.eve
        )
    spans = balances.build_balance_spans(
        accounts, opening_df, turnover_df, period, rules.same_day
    )
    if len(days) > DAYS_PER_TASK:
        tasks_per_bucket = estimate_sort_tasks(
            balances.max_daily_balance_rows(accounts, period)
            * DAYS_PER_TASK
            / len(days)
        )
        spans = shuffle_with_compact_amounts(
            spans,
            lambda df: repartition_by_date_bucket(
                df, period, DAYS_PER_TASK, ["account_rk"], tasks_per_bucket
            ),
        )
    with (
        sized_to_read(accounts, opening_df, turnover_df),
        audit.audited_run(
            warehouse, audit.FILL_BALANCES, _build_partition_targets(days).values()
        ),
        _report_overlaps(warehouse, BALANCES, period, [ACCOUNTS]),
    ):
        return warehouse.replace_slices(
            BALANCES,
            balances.expand_daily_balances(spans),
            _build_partition_targets(days),
            grouped=True,
        )


def roll_forward(
    warehouse: Warehouse, period: Period, rules: CalculationRules = DEFAULT_RULES
) -> None:
    """Recompute turnover and then balances, continuing from the stored marts. This is the nightly run."""
    fill_turnover(warehouse, period, rules)
    fill_balances(warehouse, period, rules)


def backfill(
    warehouse: Warehouse,
    period: Period,
    rules: CalculationRules = DEFAULT_RULES,
    cut_off: datetime | None = None,
) -> None:
    """Recompute turnover and balances, seeding from the source system's snapshot for the day before ``period``.

    If the balance mart has already been rolled forward to that day, its stored balances are used instead:
    a later snapshot must not overwrite the closing balances of a month that has been reported.
    """
    steps = [partial(fill_turnover, warehouse, period, rules, cut_off)]
    if any(
        warehouse.read(BALANCES, [day]).isEmpty()
        for day in (period.eve, period.eve - ONE_DAY)
    ):
        steps.append(partial(seed_balances, warehouse, period.eve, rules))
    run_concurrently(warehouse.spark, *steps)
    fill_balances(warehouse, period, rules)


def first_unfinished_day(warehouse: Warehouse, period: Period) -> date | None:
    """Return the first day of ``period`` for which the audit log does not show both marts as completed."""
    get_completed_days = partial(runs.completed_days, warehouse.read(AUDIT_LOG))
    completed_df = get_completed_days(audit.FILL_TURNOVER).join(
        get_completed_days(audit.FILL_BALANCES), "day", "semi"
    )
    completed_days = {
        row.day for row in completed_df.filter(period.holds("day")).collect()
    }
    return next((day for day in period.days() if day not in completed_days), None)


def resume(
    warehouse: Warehouse, period: Period, rules: CalculationRules = DEFAULT_RULES
) -> Period | None:
    """Resume an interrupted run of ``period`` and return the recomputed period, if any.

    Later days logged as completed are also recomputed, because they depend on the unfinished day.
    """
    start_day = first_unfinished_day(warehouse, period)
    if start_day is None:
        return None
    remaining = Period(start_day, period.last)
    roll_forward(warehouse, remaining, rules)
    return remaining


def stale_days(warehouse: Warehouse) -> DataFrame:
    """Return the days whose turnover is stale because postings arrived or were reloaded after it was computed."""
    return runs.find_stale_days(*map(warehouse.read, (POSTINGS, AUDIT_LOG, RELOADS)))


def restate(
    warehouse: Warehouse,
    period: Period,
    closed_at: datetime,
    rules: CalculationRules = DEFAULT_RULES,
) -> DataFrame:
    """Recompute ``period`` from the first day with postings received or reloaded at or after ``closed_at``.

    Returns the changed balances, which are also saved under ``findings/restated_balances``.
    """
    late_postings = warehouse.read(POSTINGS, period.days()).filter(
        _received_since(closed_at)
    )
    reloads = warehouse.read(RELOADS).filter(
        period.holds("oper_date") & _received_since(closed_at, "reloaded_at")
    )
    start_day = (
        late_postings.select("oper_date")
        .union(reloads.select("oper_date"))
        .agg(F.min("oper_date"))
        .first()[0]
    )
    affected_days = Period(start_day, period.last).days() if start_day else []
    with ScratchFolder(warehouse.spark) as scratch:
        old_balances = scratch.store(warehouse.read(BALANCES, affected_days))
        if start_day:
            roll_forward(warehouse, Period(start_day, period.last), rules)
        changes = balances.find_changed_balances(
            old_balances, warehouse.read(BALANCES, affected_days)
        )
        return warehouse.report("restated_balances", changes).rows


def _received_since(cut_off: datetime, timestamp_col: str = "received_at") -> Column:
    return expr(
        f"coalesce({timestamp_col} >= TIMESTAMP_NTZ '{cut_off.isoformat()}', false)"
    )


def _build_partition_targets(days: Sequence[date]) -> dict[tuple[date], str]:
    """Map each day's partition key to its target name in the audit log."""
    return {(day,): f"{audit.TARGET_DATE}{day}" for day in days}


def _report_overlaps(
    warehouse: Warehouse, mart: Table, period: Period, dimensions: Sequence[Table]
) -> AbstractContextManager:
    """Report overlapping versions in ``dimensions`` within ``period`` while the ``with`` block populates ``mart``."""
    dimension_specs = {
        ACCOUNTS: (account_spans, "account_rk"),
        RATES: (rate_spans, "currency_rk"),
    }

    def write_report() -> None:
        overlaps_by_table = {}
        for table in dimensions:
            build_spans, key_col = dimension_specs[table]
            overlaps_by_table[table.name] = find_overlaps(
                build_spans(warehouse.read(table), period=period), key_col, period
            )
        warehouse.report(
            f"overlapping_versions/{mart.name}",
            union_with_label("source_table", overlaps_by_table),
        )

    return alongside(warehouse.spark, write_report)
