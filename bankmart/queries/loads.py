"""Queries that set up the warehouse and validate and load the delivered ledger files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bankmart import tables
from bankmart.jobs import loads, screening, setup
from bankmart.operators.extracts import parse_lines, summarize_file_validation
from bankmart.operators.merge import union_all
from bankmart.queries.defaults import create_scratch_warehouse
from bankmart.sources.deliveries import read_delivery
from bankmart.sources.scratch import ScratchFolder
from bankmart.sources.warehouse import Dump, Warehouse


def warehouse_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create all sixteen tables from the exported data, twice to demonstrate idempotency, and return their sizes."""
    warehouse = Warehouse(spark, ScratchFolder(spark).path)
    for _ in range(2):
        setup.set_up(warehouse, Dump(spark, data_dir))
    return setup.get_table_stats(warehouse)


def extract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the validation errors in the delivered files by file, line, column and rule, to be fixed upstream."""
    return screening.find_validation_errors(
        read_delivery(spark, data_dir, tables.ALL_EXTRACTS), tables.ALL_EXTRACTS
    )


def extract_file_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each ledger file passes validation, with counts of rows read and kept."""
    records = read_delivery(spark, data_dir, tables.LEDGER_EXTRACTS)
    return union_all(
        summarize_file_validation(parse_lines(records, table), table)
        for table in tables.LEDGER_EXTRACTS
    )


def _load_and_read(
    spark: SparkSession, data_dir: str, table: tables.Table
) -> DataFrame:
    warehouse = create_scratch_warehouse(spark, data_dir)
    loads.load_detail_layer(warehouse, data_dir, [table])
    return warehouse.read(table)


def load_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the valid account files and return the account versions."""
    return _load_and_read(spark, data_dir, tables.ACCOUNTS)


def load_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the valid currency files and return the currency versions."""
    return _load_and_read(spark, data_dir, tables.CURRENCIES)


def load_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the valid files of new and corrected rates and return the exchange rates."""
    return _load_and_read(spark, data_dir, tables.RATES)


def load_ledger_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the valid ledger account files, which may omit columns, and return the chart of accounts."""
    return _load_and_read(spark, data_dir, tables.CHART)


def load_balance_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the valid snapshot files and return the source system's balance snapshots."""
    return _load_and_read(spark, data_dir, tables.SNAPSHOTS)


def load_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the postings with the deduplicated lines of the valid posting files and return the result."""
    return _load_and_read(spark, data_dir, tables.POSTING_EXTRACT)


def posting_reload_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the postings from the delivered files and return the booking days that changed."""
    return loads.reload_postings(create_scratch_warehouse(spark, data_dir), data_dir)


def collapsed_posting_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the posting lines and amounts that the load drops as duplicates, to be confirmed upstream."""
    records = read_delivery(spark, data_dir, [tables.POSTING_EXTRACT])
    return loads.collapsed_postings(create_scratch_warehouse(spark, data_dir), records)


def load_detail_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all six ledger loads and return the audit records that they add."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    existing_records = warehouse.read(tables.AUDIT_LOG)
    loads.load_detail_layer(warehouse, data_dir)
    new_records = warehouse.read(tables.AUDIT_LOG).join(existing_records, "id", "anti")
    return new_records.selectExpr(
        "event",
        "object_name",
        "schema_name",
        "status",
        "value",
        "datetime AS logged_at",
    )
