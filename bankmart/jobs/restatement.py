"""Restating closed periods after back-dated accounts, rates or opening balances have been delivered."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.jobs.loads import load_detail_layer
from bankmart.jobs.marts import (
    DEFAULT_RULES,
    CalculationRules,
    roll_forward,
    seed_balances,
)
from bankmart.jobs.reports import fill_f101
from bankmart.operators import temporal
from bankmart.operators.duplicates import symmetric_difference
from bankmart.operators.merge import union_all
from bankmart.periods import ONE_DAY, Period, parse_date
from bankmart.plans import f101
from bankmart.plans.dimensions import ACCOUNT_ATTRIBUTES, account_spans, rate_spans
from bankmart.session import run_concurrently
from bankmart.sources import files
from bankmart.sources.scratch import ScratchFolder
from bankmart.sources.warehouse import Warehouse
from bankmart.tables import ACCOUNTS, BALANCES, F101, RATES, SNAPSHOTS, Table


def restate_corrections(
    warehouse: Warehouse,
    location: str,
    period: Period,
    report_dates: Sequence[date],
    rules: CalculationRules = DEFAULT_RULES,
) -> DataFrame:
    """Load corrected accounts, rates and snapshots, and restate the closed ``period`` from the first affected day.

    Earlier days and reports are unchanged. Returns the changed report amounts, which are also saved under
    ``findings/restated_reports``. An interrupted run is safe to retry: a checkpoint file in the warehouse
    records the first day to restate until the reports are written.
    """
    spark = warehouse.spark
    checkpoint_path = f"{warehouse.root}/restating_from"

    def read_sources() -> dict[Table, DataFrame]:
        opening_df = warehouse.read(SNAPSHOTS, [period.eve])
        return {
            ACCOUNTS: warehouse.read(ACCOUNTS),
            RATES: warehouse.read(RATES),
            SNAPSHOTS: opening_df,
        }

    with ScratchFolder(spark) as scratch:
        stored_dfs = read_sources() | {F101: warehouse.read(F101)}
        old_dfs = dict(
            zip(
                stored_dfs,
                run_concurrently(
                    spark, *(partial(scratch.store, df) for df in stored_dfs.values())
                ),
            )
        )
        checkpoint = files.read_text(spark, checkpoint_path)
        # The load overwrites the old rows, so a retry must assume that any day may have changed.
        files.write_text(spark, checkpoint_path, str(period.eve))
        load_detail_layer(warehouse, location, [ACCOUNTS, RATES, SNAPSHOTS])
        candidate_days = [
            _find_first_changed_day(old_dfs, read_sources(), period, rules),
            checkpoint and parse_date(checkpoint),
        ]
        if start_day := min(filter(None, candidate_days), default=None):
            files.write_text(spark, checkpoint_path, str(start_day))
            _restate_from(warehouse, start_day, period, report_dates, rules)
        changes = warehouse.report(
            "restated_reports",
            f101.find_changed_amounts(old_dfs[F101], warehouse.read(F101)),
        )
        files.write_text(spark, checkpoint_path, "")
        return changes.rows


def _find_first_changed_day(
    old: Mapping[Table, DataFrame],
    new: Mapping[Table, DataFrame],
    period: Period,
    rules: CalculationRules,
) -> date | None:
    """The first day of ``period``, or its eve, for which an account, a rate or an opening balance differs."""
    accounts = (
        account_spans(sources[ACCOUNTS], ACCOUNT_ATTRIBUTES) for sources in (old, new)
    )
    rates = (
        rate_spans(sources[RATES], open_ended_rates=rules.open_ended_rates)
        for sources in (old, new)
    )
    changes = [
        temporal.clip_spans(temporal.diff_spans(*accounts), period),
        temporal.clip_spans(
            temporal.diff_spans(*rates), Period(period.eve, period.last)
        ),
        symmetric_difference(old[SNAPSHOTS], new[SNAPSHOTS]).withColumnRenamed(
            "on_date", "first_date"
        ),
    ]
    return union_all(changes).agg(F.min("first_date")).first()[0]


def _restate_from(
    warehouse: Warehouse,
    day: date,
    period: Period,
    report_dates: Sequence[date],
    rules: CalculationRules,
) -> None:
    # Rolled-forward opening balances are an earlier period's closing balances, so a snapshot must not overwrite them.
    if day <= period.eve and warehouse.read(BALANCES, [period.eve - ONE_DAY]).isEmpty():
        seed_balances(warehouse, period.eve, rules)
    roll_forward(warehouse, Period(max(day, period.first), period.last), rules)
    if affected_dates := [
        report_date for report_date in report_dates if report_date > day
    ]:
        fill_f101(warehouse, affected_dates)
