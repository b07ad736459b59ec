"""Jobs that build and export Form 101 and import manual corrections."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col, desc, lit

from bankmart.errors import ConstraintError
from bankmart.jobs.gate import overwrite_conflict_free_partitions
from bankmart.jobs.loads import upsert_files
from bankmart.operators.constraints import validate_constraints
from bankmart.operators.extracts import parse_lines, find_violations
from bankmart.operators.sizes import sized_to_read
from bankmart.periods import Period, parse_date
from bankmart.plans import f101
from bankmart.sources import audit
from bankmart.sources.csv_export import write_csv_file
from bankmart.sources.deliveries import read_delivery
from bankmart.sources.scratch import materialize
from bankmart.sources.warehouse import Warehouse
from bankmart.tables import ACCOUNTS, BALANCES, CHART, F101, F101_COPY, TURNOVER


def fill_f101(warehouse: Warehouse, report_dates: Sequence[date]) -> int:
    """Rebuild the report from the marts for the month before each report date; return the number of rows written.

    A ledger account with multiple chart rows uses the latest and is reported under ``findings/clashing_keys``.
    """
    periods = [Period.reported_on(day) for day in report_dates]
    targets = _build_partition_targets(periods)
    with audit.audited_run(warehouse, audit.FILL_F101, targets.values()):
        ledger_inputs = _read_ledger_inputs(warehouse, periods)
        with sized_to_read(*ledger_inputs):
            rows_written = warehouse.replace_slices(
                F101, _build_trial_balance(warehouse, ledger_inputs, periods), targets
            )
    report_df = warehouse.read(F101).filter(
        col("to_date").isin([period.last for period in periods])
    )
    conflicting_keys = (
        f101.with_conflict_flag(report_df, warehouse.read(CHART))
        .filter("clash")
        .select(*F101.key)
    )
    warehouse.report(f"clashing_keys/{F101.name}", conflicting_keys)
    return rows_written


def fill_f101_strictly(warehouse: Warehouse, report_dates: Sequence[date]) -> DataFrame:
    """Overwrite each period's report, skipping periods in which a ledger account has multiple chart rows."""
    periods = [Period.reported_on(day) for day in report_dates]
    ledger_inputs = _read_ledger_inputs(warehouse, periods)
    with sized_to_read(*ledger_inputs):
        flagged_df = f101.with_conflict_flag(
            _build_trial_balance(warehouse, ledger_inputs, periods),
            warehouse.read(CHART),
        )
        return overwrite_conflict_free_partitions(
            warehouse, audit.FILL_F101, flagged_df, _build_partition_targets(periods)
        )


def export_f101(
    warehouse: Warehouse, folder: str, report_date: date | str | None = None
) -> str:
    """Write the stored report to a single CSV file in ``folder``, latest period first, and return the file path.

    If given, ``report_date`` is added to the file name and limits the export to periods starting a month before it.
    """
    report_df = warehouse.read(F101)
    file_stem = F101.name
    if report_date is not None:
        day = parse_date(report_date)
        report_df = report_df.filter(col("from_date") == Period.reported_on(day).first)
        file_stem = f"{file_stem}_{day}"
    path = f"{folder.rstrip('/')}/{file_stem}.csv"
    sort_order = [desc("from_date"), asc("ledger_account"), asc("to_date")]
    write_csv_file(report_df, sort_order, path, F101.file_format.separator)
    return path


def read_exported_f101(spark: SparkSession, path: str) -> DataFrame:
    """Parse a report file into typed rows. Raises ConstraintError if the file fails validation."""
    lines = materialize(parse_lines(read_delivery(spark, path, [F101]), F101))
    violation = find_violations(lines, F101).first()
    if violation:
        raise ConstraintError(
            f"{path}, line {violation.line_no}: {violation.rule} {violation.column_name}".rstrip()
        )
    return lines.filter("is_data").select("value.*")


def import_f101(warehouse: Warehouse, location: str) -> int:
    """Upsert corrected report files into the report copy and return the number of lines applied.

    The copy starts as a clone of the report table; the original is never modified. Totals are not recomputed.
    """
    return merge_corrections(
        warehouse, read_delivery(warehouse.spark, location, [F101])
    )


def merge_corrections(warehouse: Warehouse, records: DataFrame) -> int:
    """Upsert corrections from a delivery that has already been read. See ``import_f101``."""
    warehouse.create(F101_COPY, warehouse.read(F101))
    validate_constraints(warehouse.read(F101_COPY), F101_COPY)
    corrections = records.filter(col("target_table") == F101.name).withColumn(
        "target_table", lit(F101_COPY.name)
    )
    return upsert_files(warehouse, corrections, F101_COPY)


def check_f101(
    warehouse: Warehouse, table: Table = F101, period: Period | None = None
) -> DataFrame:
    """Return the rule violations in the stored report or its corrected copy, for one or all periods. Read-only."""
    violations = f101.find_filing_violations(
        warehouse.read(table), warehouse.read(CHART)
    )
    if period is None:
        return violations
    return violations.filter(
        (col("from_date") == period.first) & (col("to_date") == period.last)
    )


def _read_ledger_inputs(
    warehouse: Warehouse, periods: Sequence[Period]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the accounts, balances and turnover needed to build the reports for ``periods``."""
    balances = warehouse.read(
        BALANCES, {day for period in periods for day in (period.eve, period.last)}
    )
    turnover = warehouse.read(
        TURNOVER, {day for period in periods for day in period.days()}
    )
    return warehouse.read(ACCOUNTS), balances, turnover


def _build_trial_balance(
    warehouse: Warehouse, ledger_inputs: Sequence[DataFrame], periods: Sequence[Period]
) -> DataFrame:
    return f101.build_trial_balance(
        f101.compute_ledger_totals(*ledger_inputs, periods), warehouse.read(CHART)
    )


def _build_partition_targets(periods: Sequence[Period]) -> dict[tuple[date, date], str]:
    return {
        (period.first, period.last): f"{audit.TARGET_PERIOD}{period}"
        for period in periods
    }
