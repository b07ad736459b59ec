"""Idempotent streaming sinks for the warehouse.

Spark replays a micro-batch after a failure. To make retries safe, every sink either writes absolute
values rather than increments or overwrites the batch's own partition.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from bankmart.operators.temporal import latest_per_key
from bankmart.session import settings_for
from bankmart.sources import files
from bankmart.sources.scratch import scratch_scope
from bankmart.sources.warehouse import Warehouse
from bankmart.tables import ID, Field, Table

log = logging.getLogger(__name__)

BATCH_ID_COLUMN = "batch_id"
SECONDS_BETWEEN_PROGRESS_CHECKS = 10

STREAM_DEFAULTS = {
    # Keep state on executor disks rather than the JVM heap, and skip counting state rows on every write.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def batch_table(
    name: str,
    fields: Iterable[Field],
    key: tuple[str, ...] = (),
    by_day: str | None = None,
    bucket_by: tuple[str, ...] = (),
) -> Table:
    """Define a table in the ``live`` layer, partitioned by batch ID. ``key`` identifies a row across batches."""
    partition_by = (by_day, BATCH_ID_COLUMN) if by_day else (BATCH_ID_COLUMN,)
    return Table(
        "live",
        name,
        (*fields, Field(BATCH_ID_COLUMN, ID, required=True)),
        key,
        partition_by,
        bucket_by=bucket_by,
    )


def write_batch(
    warehouse: Warehouse, table: Table, rows: DataFrame, batch_id: int
) -> None:
    batch_partitions = [(batch_id,)] if table.partition_by == (BATCH_ID_COLUMN,) else []
    warehouse.replace_slices(
        table, rows.withColumn(BATCH_ID_COLUMN, lit(batch_id)), batch_partitions
    )


def read_batches(
    warehouse: Warehouse,
    table: Table,
    before: int | None = None,
    around: DataFrame | None = None,
) -> DataFrame:
    """Read batches, optionally limited to IDs below ``before`` and to partitions and buckets matching ``around``."""
    rows = (
        warehouse.read(table)
        if around is None
        else warehouse.around(table, around).rows
    )
    return (
        rows if before is None else rows.filter(col(BATCH_ID_COLUMN) < before)
    ).drop(BATCH_ID_COLUMN)


def read_latest(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return the latest row for each key, by batch ID."""
    return latest_per_key(warehouse.read(table), table.key, BATCH_ID_COLUMN).drop(
        BATCH_ID_COLUMN
    )


def get_checkpoint_path(warehouse: Warehouse, stream_name: str) -> str:
    """Return the stream's checkpoint path, kept inside the warehouse so it stays in sync with the output tables."""
    return f"{warehouse.root}/streams/{stream_name}"


def materialize_once_per_batch(
    warehouse: Warehouse, stream_name: str, batch_id: int, rows: DataFrame
) -> DataFrame:
    """Materialize ``rows`` on the first attempt at a micro-batch and return the saved result on retries.

    Use this when ``rows`` is derived from the table it will overwrite, so a retry does not apply the batch twice.
    """
    spark = warehouse.spark
    path = f"{get_checkpoint_path(warehouse, stream_name)}/last_result"
    if files.read_text(spark, f"{path}.batch") != str(batch_id):
        rows.write.parquet(path, mode="overwrite")
        files.write_text(spark, f"{path}.batch", str(batch_id))
    return spark.read.schema(rows.schema).parquet(path)


def start_stream(
    warehouse: Warehouse,
    stream_name: str,
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query with trigger interval ``every``, or an ``availableNow`` trigger if omitted.

    In a stateful query, ``batch_handler`` must evaluate its batch exactly once, since doing so updates the state.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            batch_handler(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    defaults = {
        key: value
        for key, value in STREAM_DEFAULTS.items()
        if warehouse.spark.conf.get(key, None) is None
    }
    with settings_for(warehouse.spark, defaults):
        return writer.option(
            "checkpointLocation", get_checkpoint_path(warehouse, stream_name)
        ).start()


def await_stream(query: StreamingQuery) -> None:
    """Wait for the query to terminate, logging the duration of each non-empty micro-batch."""
    last_logged_batch_id, terminated = -1, False
    while not terminated:
        terminated = query.awaitTermination(SECONDS_BETWEEN_PROGRESS_CHECKS)
        for progress in query.recentProgress:
            if progress.batchId > last_logged_batch_id and progress.numInputRows:
                last_logged_batch_id = progress.batchId
                log.info(
                    "batch %d took %d ms", last_logged_batch_id, progress.batchDuration
                )
