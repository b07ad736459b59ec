"""Streaming upserts of incoming account files into the account table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, regexp_replace
from pyspark.sql.streaming import StreamingQuery

from bankmart.jobs.loads import upsert_rows
from bankmart.jobs.screening import accepted_files
from bankmart.sources.deliveries import read_csv_records
from bankmart.sources.warehouse import Warehouse
from bankmart.streaming.sinks import (
    batch_table,
    read_batches,
    start_stream,
    write_batch,
)
from bankmart.tables import ACCOUNTS, ID, Field

DELIVERED_ACCOUNTS = batch_table(
    "delivered_account",
    (*ACCOUNTS.fields, Field("file_no", ID)),
    bucket_by=ACCOUNTS.bucket_by,
)
FILES_PER_BATCH = 1_000


def upsert_arriving_accounts(
    warehouse: Warehouse, records: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Validate and upsert a stream of account file records. Each file must arrive in a single micro-batch.

    Accepted records are stored with their file number and the highest number wins for each key, so an
    out-of-order file cannot overwrite newer data. Only buckets containing the batch's accounts are rewritten.
    """
    return start_stream(
        warehouse, ACCOUNTS.name, records, partial(_load_batch, warehouse), every=every
    )


def upsert_arriving_files(
    warehouse: Warehouse, landing_dir: str, every: str | None = None
) -> StreamingQuery:
    """Upsert accounts like ``upsert_arriving_accounts``, from CSV files moved into ``landing_dir`` once complete.

    Files must be named ``md_account_d_<number>.csv``, where the number is a date or any increasing sequence.
    Use only one of the two account streams per warehouse.
    """
    spark = warehouse.spark

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if paths := [row.path for row in batch_df.collect()]:
            file_no = regexp_replace("file_name", "[^0-9]", "").cast(ID)
            metadata_cols = {"file_no": file_no, "target_table": lit(ACCOUNTS.name)}
            records = read_csv_records(spark, paths, ACCOUNTS.file_format.separator)
            _load_batch(warehouse, records.withColumns(metadata_cols), batch_id)

    # Stream only the file paths, so the contents are read in input splits like any other delivery.
    path_stream = spark.readStream.load(
        landing_dir,
        "binaryFile",
        "path string, modificationTime timestamp, length long, content binary",
        pathGlobFilter=f"{ACCOUNTS.name}_[0-9]*.csv",
        maxFilesPerTrigger=FILES_PER_BATCH,
    ).select("path")
    return start_stream(
        warehouse, ACCOUNTS.name, path_stream, process_batch, every=every
    )


def _load_batch(warehouse: Warehouse, records: DataFrame, batch_id: int) -> None:
    with accepted_files(warehouse, records, ACCOUNTS) as accepted:
        if not accepted.rows:
            return
        updates = accepted.lines.select("value.*", "file_no").distinct()
        write_batch(warehouse, DELIVERED_ACCOUNTS, updates, batch_id)
        history = read_batches(warehouse, DELIVERED_ACCOUNTS, around=updates).join(
            updates, list(ACCOUNTS.key), "semi"
        )
        upsert_rows(warehouse, ACCOUNTS, history, sequence="file_no")
