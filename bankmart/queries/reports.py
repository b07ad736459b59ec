"""Form 101: building, checking, exporting and correcting the monthly trial balance."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import row_number

from bankmart.jobs import close, marts, reports, restatement
from bankmart.operators.temporal import clip_spans
from bankmart.periods import Period
from bankmart.plans import balances, f101
from bankmart.plans.turnover import build_account_turnover
from bankmart.queries.defaults import (
    JANUARY,
    JANUARY_REPORT_DATE,
    QUARTER,
    QUARTER_REPORT_DATES,
    read,
    create_scratch_warehouse,
)
from bankmart.session import run_concurrently
from bankmart.sources.deliveries import read_csv_records
from bankmart.sources.scratch import materialize
from bankmart.sources.warehouse import Warehouse
from bankmart.tables import ACCOUNTS, CHART, F101, F101_COPY, POSTINGS, RATES, SNAPSHOTS


def f101_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the January 2018 trial balance from postings via both marts and return the stored report."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    close.rebuild(warehouse, JANUARY, [JANUARY_REPORT_DATE])
    return warehouse.read(F101)


def f101_multi_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill Q1 2018 with four report dates and return the report table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    close.rebuild(warehouse, QUARTER, QUARTER_REPORT_DATES)
    return warehouse.read(F101)


def f101_period_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger accounts whose opening balance in the quarter's reports is not their previous closing balance."""
    return f101.find_period_breaks(f101_multi_period(spark, data_dir))


def f101_strict_key_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quarter's reports in strict mode and count stored rows and conflicting ledger accounts per period."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    marts.backfill(warehouse, QUARTER)
    summary = reports.fill_f101_strictly(warehouse, QUARTER_REPORT_DATES)
    return summary.withColumnsRenamed(
        {"keys": "ledger_accounts", "clashing_keys": "clashing_accounts"}
    )


def f101_export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full quarter and January to separate CSV files and read their records back."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    close.rebuild(warehouse, QUARTER, QUARTER_REPORT_DATES)
    export = partial(reports.export_f101, warehouse, f"{warehouse.root}/exports")
    paths = run_concurrently(spark, export, partial(export, JANUARY_REPORT_DATE))
    records = read_csv_records(spark, paths, F101.file_format.separator)
    record_no = row_number().over(Window.partitionBy("file_name").orderBy("line_no"))
    return records.select(
        "file_name", record_no.cast("long").alias("line_no"), "line_text"
    )


def _create_corrected_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = create_scratch_warehouse(spark, data_dir)
    close.rebuild(warehouse, JANUARY, [JANUARY_REPORT_DATE])
    reports.import_f101(warehouse, data_dir)
    return warehouse


def f101_import_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the copy of January's report after upserting the delivered manual corrections."""
    return _create_corrected_warehouse(spark, data_dir).read(F101_COPY)


def f101_hand_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amounts in January's report that manual corrections change or add, for sign-off."""
    warehouse = _create_corrected_warehouse(spark, data_dir)
    return f101.find_corrections(warehouse.read(F101), warehouse.read(F101_COPY))


def f101_filing_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the manually corrected report copy before filing and return the rule violations."""
    return reports.check_f101(_create_corrected_warehouse(spark, data_dir), F101_COPY)


def backdated_corrections_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """The amounts of the closed quarter's reports that the delivered accounts, rates and opening balances change."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    close.rebuild(warehouse, QUARTER, QUARTER_REPORT_DATES)
    return restatement.restate_corrections(
        warehouse, data_dir, QUARTER, QUARTER_REPORT_DATES
    )


def month_end_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close January 2018 from the delivered files and read back the exported report."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    path = close.close_month(
        warehouse, data_dir, JANUARY_REPORT_DATE, f"{warehouse.root}/exports"
    )
    return reports.read_exported_f101(spark, path)


def _compute_january_totals(
    spark: SparkSession, data_dir: str, same_day: bool = False
) -> DataFrame:
    """Run ``compute_ledger_totals`` for January without stored marts, expanding only the last day's balances."""
    postings, accounts, rates, snapshots = read(
        spark, data_dir, POSTINGS, ACCOUNTS, RATES, SNAPSHOTS
    )
    opening = balances.build_opening_balances(snapshots, rates, JANUARY.eve)
    turnover = materialize(build_account_turnover(postings, accounts, rates, JANUARY))
    spans = balances.build_balance_spans(accounts, opening, turnover, JANUARY, same_day)
    closing = balances.expand_daily_balances(
        clip_spans(spans, Period.of_day(JANUARY.last))
    )
    return f101.compute_ledger_totals(
        accounts, opening.unionByName(closing), turnover, [JANUARY]
    )


def f101_same_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build January's trial balance with the last day's turnover included in the closing balances."""
    return f101.build_trial_balance(
        _compute_january_totals(spark, data_dir, same_day=True),
        *read(spark, data_dir, CHART),
    )


def f101_balance_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile opening balance plus turnover to closing balance per January row, breaking down any difference."""
    reconciliation = f101.check_balance_identity(
        _compute_january_totals(spark, data_dir), *read(spark, data_dir, CHART)
    )
    return reconciliation.drop("from_date", "to_date")


def f101_omitted_ledger_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger accounts missing from January's report for want of an opening balance."""
    return f101.find_omitted_ledger_accounts(
        _compute_january_totals(spark, data_dir)
    ).drop("from_date", "to_date")


def f101_chart_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up January's report by first-order account, section, chapter and balance sheet side."""
    (chart,) = read(spark, data_dir, CHART)
    report = f101.build_trial_balance(_compute_january_totals(spark, data_dir), chart)
    return f101.roll_up_by_chart(report, chart).drop("from_date", "to_date")
