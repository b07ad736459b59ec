"""End-to-end ledger pipelines.

Each stage's output is written before the next stage reads it, and a failure stops all downstream stages.
Every stage is idempotent, so an interrupted pipeline can simply be rerun.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from bankmart.jobs.loads import load_detail_layer
from bankmart.jobs.marts import DEFAULT_RULES, CalculationRules, backfill
from bankmart.jobs.reports import export_f101, fill_f101
from bankmart.periods import Period
from bankmart.sources.warehouse import Warehouse


def rebuild(
    warehouse: Warehouse,
    period: Period,
    report_dates: Sequence[date] = (),
    rules: CalculationRules = DEFAULT_RULES,
) -> None:
    """Backfill both marts for ``period``, seeding them from a snapshot if they are new, then rebuild the reports."""
    backfill(warehouse, period, rules)
    if report_dates:
        fill_f101(warehouse, report_dates)


def close_month(
    warehouse: Warehouse,
    location: str,
    report_date: date,
    folder: str,
    rules: CalculationRules = DEFAULT_RULES,
    strict: bool = False,
) -> str:
    """Load the delivery at ``location``, close the month before ``report_date``, and return the report file's path."""
    load_detail_layer(warehouse, location, strict=strict)
    rebuild(warehouse, Period.reported_on(report_date), [report_date], rules)
    return export_f101(warehouse, folder, report_date)
