"""Jobs that load and repair the loan tables and rebuild the loan-holiday mart."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame

from bankmart.jobs.diagnosis import profile_loans
from bankmart.jobs.loads import append_files
from bankmart.jobs.screening import accepted_files
from bankmart.operators.duplicates import deduplicate_by_key
from bankmart.operators.extracts import get_raw_field
from bankmart.plans import loan_mart
from bankmart.session import run_concurrently
from bankmart.sources.deliveries import read_delivery
from bankmart.sources.warehouse import Warehouse
from bankmart.tables import DEALS, HOLIDAYS, LOAN_MART, PRODUCTS, STAGED_PRODUCTS, Table


def append_deals(warehouse: Warehouse, location: str) -> int:
    """Append the valid deal files at ``location`` and return the row count. A rerun appends duplicates."""
    return append_files(
        warehouse, read_delivery(warehouse.spark, location, [DEALS]), DEALS
    )


def append_product_versions(
    warehouse: Warehouse, location: str, start_dates: Sequence[date]
) -> int:
    """Append only the product lines whose start date is in ``start_dates`` and formatted exactly as yyyy-MM-dd."""
    records = read_delivery(warehouse.spark, location, [PRODUCTS])
    return append_files(
        warehouse, records, PRODUCTS, build_start_date_filter(start_dates)
    )


def stage_products(warehouse: Warehouse, location: str) -> int:
    """Overwrite the staging table with the valid product files at ``location``, for comparison before loading."""
    with accepted_files(
        warehouse, read_delivery(warehouse.spark, location, [PRODUCTS]), PRODUCTS
    ) as accepted:
        return warehouse.replace(STAGED_PRODUCTS, accepted.lines.select("value.*"))


def deduplicate(
    warehouse: Warehouse, table: Table, keys: Sequence[str] | None = None
) -> int:
    """Deduplicate a table in place by ``keys`` (all columns by default) and return the remaining row count."""
    return warehouse.replace(
        table, deduplicate_by_key(warehouse.read(table), keys or table.columns)
    )


def rebuild_mart(warehouse: Warehouse) -> int:
    """Rebuild the loan-holiday mart and return its row count. A failed run leaves the existing mart intact."""
    return warehouse.replace(
        LOAN_MART,
        loan_mart.build_loan_holiday_info(
            *map(warehouse.read, (DEALS, HOLIDAYS, PRODUCTS))
        ),
    )


def repair(
    warehouse: Warehouse, location: str, start_dates: Sequence[date]
) -> DataFrame:
    """Load the missing deal and product versions, deduplicate products and rebuild the mart.

    The pre-repair profile is saved under ``findings/loan_profile``. Returns the mart rows of deals that
    are still duplicated; these do not block the rebuild. Run this once per delivery.
    """
    records = read_delivery(warehouse.spark, location, [DEALS, PRODUCTS])
    warehouse.note("loan_profile", profile_loans(warehouse))
    repair_sources(warehouse, records, start_dates)
    rebuild_mart(warehouse)
    return warehouse.report(
        "duplicated_deals", loan_mart.duplicated_deals(warehouse.read(LOAN_MART))
    ).rows


def repair_sources(
    warehouse: Warehouse, records: DataFrame, start_dates: Sequence[date]
) -> None:
    """Run the deal and product steps of ``repair`` without rebuilding the mart."""

    def repair_products() -> None:
        append_files(warehouse, records, PRODUCTS, build_start_date_filter(start_dates))
        deduplicate(warehouse, PRODUCTS)

    run_concurrently(
        warehouse.spark,
        partial(append_files, warehouse, records, DEALS),
        repair_products,
    )


def build_start_date_filter(start_dates: Sequence[date]) -> Column:
    """Build a predicate for parsed product lines whose raw version date is one of ``start_dates`` in ISO format."""
    return get_raw_field(PRODUCTS, loan_mart.VERSION_COLUMN).isin(
        [day.isoformat() for day in start_dates]
    )
