"""Warehouse initialization, inspection and catalog registration."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from bankmart.errors import BankmartError, MissingInputError
from bankmart.functions.csv import literal
from bankmart.operators.constraints import (
    count_constraint_violations,
    validate_constraints,
)
from bankmart.operators.merge import union_with_label, union_all
from bankmart.session import run_concurrently
from bankmart.sources import files
from bankmart.sources.warehouse import BUCKET_COLUMN, Dump, Warehouse
from bankmart.tables import ALL_TABLES, SOURCE_TABLES, Table


def set_up(warehouse: Warehouse, existing_dump: Dump | None = None) -> list[Table]:
    """Create every table that does not exist yet, and return those. Safe to run again.

    Source tables take over their rows from ``existing``, which must keep the keys and required columns.
    """
    if existing_dump is not None and not any(map(existing_dump.exists, SOURCE_TABLES)):
        raise MissingInputError(f"{existing_dump.folder} holds no table to take over")

    def create_table(table: Table) -> bool:
        if (
            warehouse.exists(table)
            or existing_dump is None
            or table not in SOURCE_TABLES
            or not existing_dump.exists(table)
        ):
            return warehouse.create(table)
        seed_df = existing_dump.read(table)
        validate_constraints(seed_df, table)
        return warehouse.create(table, seed_df)

    created = run_concurrently(
        warehouse.spark, *(partial(create_table, table) for table in ALL_TABLES)
    )
    return [table for table, is_new in zip(ALL_TABLES, created) if is_new]


def get_table_stats(warehouse: Warehouse) -> DataFrame:
    """Return the column and row counts of each stored table."""
    return union_all(
        warehouse.read(table).select(
            lit(table.layer).alias("schema_name"),
            lit(table.name).alias("table_name"),
            lit(len(warehouse.stored_schema(table))).alias("column_count"),
            count("*").alias("row_count"),
        )
        for table in ALL_TABLES
        if warehouse.exists(table)
    )


def check_tables(warehouse: Warehouse) -> DataFrame:
    """Count stored rows that violate a declared key or constraint. Only external writes can cause violations."""
    violation_counts = {
        table.name: count_constraint_violations(warehouse.read(table), table)
        for table in ALL_TABLES
        if table.has_rules
    }
    return union_with_label("table_name", violation_counts)


def register_views(warehouse: Warehouse) -> None:
    """Register each table's current contents as a temporary view of the same name for ``spark.sql``."""
    for table in ALL_TABLES:
        warehouse.read(table).createOrReplaceTempView(table.name)


def register_tables(warehouse: Warehouse, prefix: str = "") -> list[str]:
    """Register the stored tables in the Spark catalog as ``<prefix><layer>.<table>`` and return those names.

    They are external tables, so dropping one does not delete its files. A shared metastore makes them visible
    to other SQL users; rerun this to sync new partitions. ``SELECT *`` lists partition columns last.
    """
    spark, names = warehouse.spark, []
    for table in filter(warehouse.exists, ALL_TABLES):
        name = f"{prefix}{table}"
        path = files.qualify_path(spark, warehouse.path(table))
        partition_cols = warehouse.levels(table)
        columns_ddl = table.schema.toDDL() + (
            f", {BUCKET_COLUMN} INT" if BUCKET_COLUMN in partition_cols else ""
        )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
        )
        # Use a separate location so that dropping the database does not delete the layer's data directory.
        database_path = files.qualify_path(
            spark, f"{warehouse.root}/sql/{prefix}{table.layer}"
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {prefix}{table.layer} LOCATION {literal(database_path)}"
        )
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) USING parquet {partition_clause}
            LOCATION {literal(path)} COMMENT {literal(path)}"""
        )
        if spark.catalog.getTable(name).description != path:
            raise BankmartError(
                f"the catalog already has another table {name}; choose a prefix for this warehouse"
            )
        spark.sql(
            f"REPAIR TABLE {name} SYNC PARTITIONS"
            if partition_cols
            else f"REFRESH TABLE {name}"
        )
        names.append(name)
    return names
