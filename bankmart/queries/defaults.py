"""Default dates and table access helpers for the predefined queries."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from bankmart.periods import Period
from bankmart.sources.scratch import ScratchFolder
from bankmart.sources.warehouse import Warehouse, open_tables
from bankmart.tables import ALL_TABLES, EXPORTED_TABLES, RELOADS, Table

JANUARY = Period(date(2018, 1, 1), date(2018, 1, 31))
JANUARY_REPORT_DATE = date(2018, 2, 1)
JANUARY_CLOSED_AT = datetime(2018, 2, 1)
QUARTER = Period(date(2018, 1, 1), date(2018, 3, 31))
QUARTER_REPORT_DATES = (
    date(2018, 2, 1),
    date(2018, 3, 1),
    date(2018, 3, 31),
    date(2018, 4, 1),
)

# Effective dates for which most product rows were never loaded into the warehouse.
MISSING_PRODUCT_DATES = (date(2023, 1, 1), date(2023, 8, 11))


def read(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return list(map(open_tables(spark, data_dir).read, tables))


def create_scratch_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse seeded with the source tables in ``data_dir``. Its marts start empty."""
    return Warehouse(
        spark, ScratchFolder(spark).path, open_tables(spark, data_dir), EXPORTED_TABLES
    )


def create_scratch_warehouse_with_marts(
    spark: SparkSession, data_dir: str
) -> Warehouse:
    """Create a scratch warehouse seeded with all tables in ``data_dir``, including the marts."""
    return Warehouse(
        spark,
        ScratchFolder(spark).path,
        open_tables(spark, data_dir),
        (*ALL_TABLES, RELOADS),
    )
