"""Loan queries: diagnostics, table repair, the loan-holiday mart and loan book reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bankmart.jobs import diagnosis, loans
from bankmart.operators.duplicates import find_duplicate_entities, diff_by_key
from bankmart.operators.merge import union_with_label
from bankmart.operators.ordering import sort_with_salt
from bankmart.operators.profiles import profile_columns
from bankmart.periods import month_end
from bankmart.plans import loan_book, loan_mart
from bankmart.plans.loan_mart import (
    DEAL_VERSION_KEY,
    PRODUCT_VERSION_KEY,
    VERSION_COLUMN,
)
from bankmart.queries.defaults import (
    MISSING_PRODUCT_DATES,
    create_scratch_warehouse_with_marts,
    read,
    create_scratch_warehouse,
)
from bankmart.sources.deliveries import read_delivery
from bankmart.tables import DEALS, HOLIDAYS, LOAN_MART, PRODUCTS, STAGED_PRODUCTS

COMPARED_PRODUCT_DATE = date(2023, 3, 15)
LOAN_BOOK_YEAR = 2023


def append_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the valid deal files and return the deal table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    loans.append_deals(warehouse, data_dir)
    return warehouse.read(DEALS)


def append_product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the delivered versions for the two missing start dates and return the product table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    loans.append_product_versions(warehouse, data_dir, MISSING_PRODUCT_DATES)
    return warehouse.read(PRODUCTS)


def dedup_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the product table without duplicate rows and return it."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    warehouse.create(PRODUCTS)
    loans.deduplicate(warehouse, PRODUCTS)
    return warehouse.read(PRODUCTS)


def dedup_deal_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically deduplicate the deal table by deal and version date and return it."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    warehouse.create(DEALS)
    loans.deduplicate(warehouse, DEALS, DEAL_VERSION_KEY)
    return warehouse.read(DEALS)


def loan_holiday_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the loan-holiday mart from the unmodified loan tables and return it."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    loans.rebuild_mart(warehouse)
    return warehouse.read(LOAN_MART)


def loan_mart_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loan-holiday mart after loading missing versions and deduplicating products."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    loans.repair(warehouse, data_dir, MISSING_PRODUCT_DATES)
    return warehouse.read(LOAN_MART)


def loan_mart_fanout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of deals that join fan-out would duplicate in a mart rebuild, without writing anything."""
    return loan_mart.find_join_fanout(*read(spark, data_dir, DEALS, HOLIDAYS, PRODUCTS))


def loan_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct keys per version date in each loan table and the mart."""
    *source_dfs, staged_df = read(
        spark, data_dir, DEALS, HOLIDAYS, PRODUCTS, STAGED_PRODUCTS
    )
    return loan_mart.profile_versions(
        *source_dfs, staged_df, loan_mart.count_mart_rows(*source_dfs)
    )


def loan_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, distinct count and top value frequency for every column of the loan tables."""
    profiles = {
        table.name: profile_columns(*read(spark, data_dir, table))
        for table in (DEALS, HOLIDAYS, PRODUCTS)
    }
    return union_with_label("source_table", profiles)


def duplicate_deal_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all versions of deals duplicated within a version date, sorted by date and deal."""
    return sort_with_salt(
        find_duplicate_entities(
            *read(spark, data_dir, DEALS), "deal_rk", VERSION_COLUMN
        ),
        [VERSION_COLUMN, "deal_rk"],
    )


def duplicate_holiday_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all holidays of deals with multiple holidays on one version date, sorted by date and deal."""
    return sort_with_salt(
        find_duplicate_entities(
            *read(spark, data_dir, HOLIDAYS), "deal_rk", VERSION_COLUMN
        ),
        [VERSION_COLUMN, "deal_rk"],
    )


def duplicate_mart_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of deals duplicated within a version date in the stored loan-holiday mart.

    The mart is built first only if it does not exist in ``data_dir``.
    """
    warehouse = create_scratch_warehouse_with_marts(spark, data_dir)
    if not warehouse.base.exists(LOAN_MART):
        loans.rebuild_mart(warehouse)
    return diagnosis.stored_duplicates(warehouse, LOAN_MART)


def stored_loan_mart_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the stored loan-holiday mart for duplicate, missing and stale rows after repairing its sources."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    loans.rebuild_mart(warehouse)
    loans.repair_sources(
        warehouse,
        read_delivery(spark, data_dir, [DEALS, PRODUCTS]),
        MISSING_PRODUCT_DATES,
    )
    return diagnosis.audit_loan_mart(warehouse)


def loan_delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the delivered deal and product files against the stored tables by version date."""
    return diagnosis.reconcile_delivery(
        create_scratch_warehouse_with_marts(spark, data_dir), data_dir
    )


def duplicate_product_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all versions of each duplicated product in the stored table and in the staged delivery."""
    duplicates_by_table = {
        table.name: find_duplicate_entities(
            *read(spark, data_dir, table), "product_rk", VERSION_COLUMN
        )
        for table in (PRODUCTS, STAGED_PRODUCTS)
    }
    return sort_with_salt(
        union_with_label("source_table", duplicates_by_table),
        ["source_table", VERSION_COLUMN, "product_rk"],
    )


def product_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct rows found in only one of the stored products and the staged versions of 15 March 2023."""
    return diagnosis.compare_products(
        create_scratch_warehouse_with_marts(spark, data_dir), COMPARED_PRODUCT_DATE
    )


def product_keyed_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product versions that the staged delivery would add, remove or change."""
    return diff_by_key(
        *read(spark, data_dir, PRODUCTS, STAGED_PRODUCTS), PRODUCT_VERSION_KEY
    )


def product_delivery_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the valid product files and return the versions that differ from the stored table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    loans.stage_products(warehouse, data_dir)
    return diff_by_key(
        warehouse.read(PRODUCTS), warehouse.read(STAGED_PRODUCTS), PRODUCT_VERSION_KEY
    )


def loan_version_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why deals have no matching product or holiday per version date, to show which dates need loading."""
    return loan_mart.compute_version_coverage(
        *read(spark, data_dir, DEALS, HOLIDAYS, PRODUCTS)
    )


def holiday_interval_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each holiday to the deal and product versions valid on its effective date."""
    return loan_mart.match_by_interval(
        *read(spark, data_dir, DEALS, HOLIDAYS, PRODUCTS)
    )


def deal_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes between consecutive versions of each deal."""
    return loan_book.build_change_history(*read(spark, data_dir, DEALS))


def loan_book_month_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loan book and payment holiday totals by department and deal type at each month end of 2023."""
    month_ends = [month_end(LOAN_BOOK_YEAR, month) for month in range(1, 13)]
    return loan_book.summarize_loan_book(
        *read(spark, data_dir, DEALS, HOLIDAYS), month_ends
    )


def deal_holiday_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each deal's overlapping or adjacent payment holidays into continuous periods."""
    return loan_book.merge_holiday_periods(*read(spark, data_dir, HOLIDAYS))


def holiday_date_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count holidays whose dates are missing, out of order or after the last permitted date."""
    return loan_book.count_holiday_date_violations(*read(spark, data_dir, HOLIDAYS))


def connected_borrower_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's group of borrowers linked by shared agreements, with the group's total loan amount."""
    return loan_book.find_borrower_groups(*read(spark, data_dir, DEALS))
