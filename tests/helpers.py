"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bankmart.tables import EXPORTED_TABLES, Table


def jan(day: int) -> date:
    return date(2018, 1, day)


def _to_arrow_table(schema: StructType, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Omitted fields are null; decimals may be integers or strings."""
    arrow_schema = to_arrow_schema(schema)
    decimal_columns = {
        field.name for field in arrow_schema if pa.types.is_decimal(field.type)
    }
    records = (
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    )
    typed_records = [
        {
            name: (
                Decimal(value)
                if name in decimal_columns and value is not None
                else value
            )
            for name, value in row.items()
        }
        for row in records
    ]
    return pa.Table.from_pylist(typed_records, arrow_schema)


def make_df(
    spark: SparkSession, table_or_ddl: Table | str, rows: Iterable[tuple | dict] = ()
) -> DataFrame:
    schema = (
        table_or_ddl.schema
        if isinstance(table_or_ddl, Table)
        else StructType.fromDDL(table_or_ddl)
    )
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_dump(
    folder: Path, rows_by_table: Mapping[Table, Iterable[tuple | dict]]
) -> str:
    """Write each exported table to ``folder`` as Parquet and return the path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table in EXPORTED_TABLES:
        pq.write_table(
            _to_arrow_table(table.schema, rows_by_table.get(table, ())),
            folder / f"{table.name}.parquet",
        )
    return str(folder)


def make_delivery_rows(table: Table, *files: list[str]) -> list[tuple]:
    """Build landing table rows from files given as lists of lines. Files and lines are numbered from 1."""
    return [
        (file_no, table.name, line_no, line)
        for file_no, lines in enumerate(files, start=1)
        for line_no, line in enumerate(lines, start=1)
    ]


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for comparisons that ignore order but respect duplicate counts."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for table in EXPORTED_TABLES:
            connection.sql(
                f"CREATE VIEW {table.name} AS FROM '{data_dir}/{table.name}.parquet'"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that columns and rows match the DuckDB query result, with a small tolerance for doubles only."""
    columns, expected = run_sql(data_dir, sql)
    assert result_df.columns == columns
    double_indices = [
        index for index, (_, dtype) in enumerate(result_df.dtypes) if dtype == "double"
    ]

    def drop_double_fields(row: tuple) -> tuple:
        return tuple(
            value for index, value in enumerate(row) if index not in double_indices
        )

    actual = result_df.collect()
    assert to_multiset(map(drop_double_fields, actual)) == to_multiset(
        map(drop_double_fields, expected)
    )
    for index in double_indices:
        actual_values, expected_values = (
            {
                drop_double_fields(row): row[index]
                for row in rows
                if row[index] is not None
            }
            for rows in (actual, expected)
        )
        assert actual_values == pytest.approx(expected_values, rel=1e-12)


def make_failing_df(df: DataFrame) -> DataFrame:
    """Return a DataFrame that fails only when an action evaluates it."""
    return df.where("assert_true(rand() < 0, 'made-up failure') IS NULL")


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
