"""Profiling and reconciliation of the stored loan tables and loan mart. These jobs do not modify any table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from bankmart.functions.dates import build_date_filter
from bankmart.operators.duplicates import (
    find_duplicate_entities,
    count_rows_by_side,
    symmetric_difference,
)
from bankmart.operators.extracts import parse_lines, get_valid_rows, find_violations
from bankmart.operators.merge import union_with_label
from bankmart.operators.ordering import sort_with_salt
from bankmart.operators.profiles import profile_keys
from bankmart.plans import loan_mart
from bankmart.plans.loan_mart import VERSION_COLUMN
from bankmart.session import run_concurrently
from bankmart.sources.deliveries import read_delivery
from bankmart.sources.scratch import ScratchFolder
from bankmart.sources.warehouse import Warehouse
from bankmart.tables import DEALS, HOLIDAYS, LOAN_MART, PRODUCTS, STAGED_PRODUCTS, Table

# Entity key column of each versioned loan table.
ENTITY_KEYS = {
    DEALS: "deal_rk",
    HOLIDAYS: "deal_rk",
    PRODUCTS: "product_rk",
    STAGED_PRODUCTS: "product_rk",
    LOAN_MART: "deal_rk",
}


def profile_loans(warehouse: Warehouse) -> DataFrame:
    """Count the rows and distinct keys per version date in each stored loan table and the stored mart."""
    return loan_mart.profile_versions(
        *map(warehouse.read, (DEALS, HOLIDAYS, PRODUCTS, STAGED_PRODUCTS, LOAN_MART))
    )


def stored_duplicates(warehouse: Warehouse, table: Table) -> DataFrame:
    """List all stored versions of each deal or product that has duplicates within a version date."""
    return sort_with_salt(
        find_duplicate_entities(
            warehouse.read(table), ENTITY_KEYS[table], VERSION_COLUMN
        ),
        [VERSION_COLUMN, ENTITY_KEYS[table]],
    )


def compare_products(warehouse: Warehouse, version_date: date) -> DataFrame:
    """List the distinct rows found in only one of the stored products and the staged versions of one date."""
    staged_df = warehouse.read(STAGED_PRODUCTS).filter(
        col(VERSION_COLUMN) == version_date
    )
    return symmetric_difference(warehouse.read(PRODUCTS), staged_df)


def audit_loan_mart(warehouse: Warehouse) -> DataFrame:
    """List the deal versions that are duplicated, missing or stale in the loan mart compared with its sources.

    Also saves the mart's row and deal counts per version date under ``findings/loan_mart_profile``, and all
    stored rows of the duplicated deals under ``findings/duplicated_deals``.
    """
    stored_df = warehouse.read(LOAN_MART)
    expected_df = loan_mart.build_loan_holiday_info(
        *map(warehouse.read, (DEALS, HOLIDAYS, PRODUCTS))
    )
    audit, *_ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.report(
            "loan_mart_audit", loan_mart.audit_mart(stored_df, expected_df)
        ),
        lambda: warehouse.note(
            "loan_mart_profile", profile_keys(stored_df, "deal_rk", VERSION_COLUMN)
        ),
        lambda: warehouse.report(
            "duplicated_deals", loan_mart.duplicated_deals(stored_df)
        ),
    )
    return audit.rows


def reconcile_delivery(
    warehouse: Warehouse, location: str, version_dates: Sequence[date] = ()
) -> DataFrame:
    """Reconcile the deal and product files at ``location`` with the stored tables, for some or all version dates.

    All valid lines are compared, even in files that a load would reject. Invalid lines and files are saved under
    ``findings/unreconciled_lines``, and rows present on only one side under ``findings/differing_rows``.
    """
    records = read_delivery(warehouse.spark, location, [DEALS, PRODUCTS])
    version_filter = (
        build_date_filter(VERSION_COLUMN, version_dates) if version_dates else lit(True)
    )

    def reconcile_table(table: Table) -> DataFrame:
        with ScratchFolder(warehouse.spark) as scratch:
            parsed_df = scratch.store(
                parse_lines(records, table).drop("texts", "carried")
            )
            warehouse.report(
                f"unreconciled_lines/{table.name}", find_violations(parsed_df, table)
            )
            dfs_by_side = {
                "delivered": get_valid_rows(parsed_df).filter(version_filter),
                "stored": warehouse.read(table).filter(version_filter),
            }
            counts_df = scratch.store(count_rows_by_side(**dfs_by_side))
            unmatched_df = counts_df.filter("delivered_rows = 0 OR stored_rows = 0")
            side_expr = "IF(stored_rows = 0, 'delivered', 'stored') AS side"
            warehouse.note(
                f"differing_rows/{table.name}",
                unmatched_df.selectExpr(side_expr, *table.columns),
            )
            return warehouse.note(
                f"reconciliation/{table.name}",
                loan_mart.reconcile_counts(counts_df, ENTITY_KEYS[table]),
            ).rows

    deals, products = run_concurrently(
        warehouse.spark,
        partial(reconcile_table, DEALS),
        partial(reconcile_table, PRODUCTS),
    )
    return union_with_label(
        "target_table", {DEALS.name: deals, PRODUCTS.name: products}
    )
