"""Data quality checks on the ledger's dimensions, postings and run history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from bankmart.jobs import marts
from bankmart.operators.merge import union_with_label, union_all
from bankmart.operators.profiles import find_orphan_keys
from bankmart.plans import controls, dimensions, runs
from bankmart.queries.defaults import QUARTER, create_scratch_warehouse_with_marts, read
from bankmart.sources.warehouse import open_tables
from bankmart.tables import (
    ACCOUNTS,
    AUDIT_LOG,
    CHART,
    CURRENCIES,
    FOREIGN_KEYS,
    POSTINGS,
    RATES,
    SNAPSHOTS,
    VERSIONED_DIMENSIONS,
)

STOCKTAKE_DAY = date(2018, 2, 14)


def accounts_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts open on 14 February 2018, with their currency, rate and ledger account."""
    return dimensions.get_open_accounts(
        *read(spark, data_dir, ACCOUNTS, CURRENCIES, RATES, CHART), STOCKTAKE_DAY
    )


def account_history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the account versions into a minimal history without overlaps."""
    return dimensions.compact_account_history(*read(spark, data_dir, ACCOUNTS))


def dimension_interval_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlaps, gaps, and open-ended or inverted intervals in the four versioned dimensions."""
    source = open_tables(spark, data_dir)
    issues = {
        table.name: controls.find_interval_issues(source.read(table), *columns)
        for table, columns in VERSIONED_DIMENSIONS.items()
    }
    return union_with_label("source_table", issues)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values that are missing from their parent table."""
    source = open_tables(spark, data_dir)
    return union_all(
        find_orphan_keys(source.read(child), columns, source.read(parent), key).select(
            lit(child.name).alias("source_table"), "*"
        )
        for child, columns, parent, key in FOREIGN_KEYS
    )


def default_rate_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find turnover converted at the default rate of 1 because an account version or a rate is missing."""
    return controls.find_default_rate_turnover(
        *read(spark, data_dir, POSTINGS, ACCOUNTS, RATES)
    )


def double_entry_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, per day, that the debit and credit legs of the postings have the same rouble value."""
    return controls.check_double_entry(
        *read(spark, data_dir, POSTINGS, ACCOUNTS, RATES)
    )


def snapshot_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the change between each account's consecutive balance snapshots against its postings."""
    return controls.reconcile_snapshots(
        *read(spark, data_dir, SNAPSHOTS, POSTINGS, ACCOUNTS)
    )


def dormant_account_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of 30 days or more in the first quarter when an open account had no postings."""
    return controls.find_dormant_periods(
        *read(spark, data_dir, ACCOUNTS, POSTINGS), QUARTER
    )


def audit_run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration of each logged run, or null for runs that never completed."""
    return runs.compute_run_durations(*read(spark, data_dir, AUDIT_LOG))


def stale_turnover_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose turnover must be recomputed because postings arrived or were reloaded after the last run."""
    return marts.stale_days(create_scratch_warehouse_with_marts(spark, data_dir))
