"""Small-file compaction for tables with frequent small writes: the audit log and streaming sink tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from bankmart.operators.temporal import latest_per_key
from bankmart.sources.warehouse import Warehouse
from bankmart.streaming.sinks import BATCH_ID_COLUMN
from bankmart.tables import Table


def compact(warehouse: Warehouse, table: Table) -> int:
    """Compact a table into a few large files and return its row count. Not safe with concurrent writers.

    For streaming tables, also drop rows superseded by later micro-batches. The stream can resume afterwards.
    """
    df = warehouse.read(table)
    if BATCH_ID_COLUMN in table.partition_by:
        df = _compact_batches(df, table)
    return warehouse.replace(
        table, df if warehouse.levels(table) else df.hint("rebalance")
    )


def _compact_batches(df: DataFrame, table: Table) -> DataFrame:
    """Merge all micro-batches except the latest, which the stream may replay and overwrite after a failure."""
    latest_batch_id = df.agg(F.max(BATCH_ID_COLUMN)).first()[0] or 0
    committed_df = df.filter(col(BATCH_ID_COLUMN) < latest_batch_id)
    if table.key:
        committed_df = latest_per_key(committed_df, table.key, BATCH_ID_COLUMN)
    return df.filter(col(BATCH_ID_COLUMN) == latest_batch_id).unionByName(
        committed_df.withColumn(BATCH_ID_COLUMN, lit(latest_batch_id - 1))
    )
