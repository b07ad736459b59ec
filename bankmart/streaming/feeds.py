"""Parquet file stream sources, and utilities for replaying a stored table as a stream."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, unix_seconds, when, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from bankmart.functions.dates import ntz_to_timestamp
from bankmart.operators.sizes import estimate_partition_count
from bankmart.session import settings_for
from bankmart.sources import files
from bankmart.sources.scratch import ScratchFolder
from bankmart.streaming.sinks import await_stream


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Recursively read the Parquet files in ``folder`` as a stream, oldest first."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(folder)


class Replay:
    """Splits stored rows into numbered batches for running a streaming job over historical data."""

    def __init__(self, rows: DataFrame, batch_index: Column, num_batches: int):
        self.spark = rows.sparkSession
        self.deliveries = num_batches
        self.partitions = estimate_partition_count(rows)
        self._folder = ScratchFolder(self.spark)
        self._schema = rows.schema
        rows.withColumn("delivery", batch_index).write.parquet(
            f"{self._folder.path}/waiting", partitionBy="delivery"
        )
        files.make_folder(self.spark, f"{self._folder.path}/arrived")

    @classmethod
    def by_arrival(
        cls, rows: DataFrame, timestamp_col: str, num_batches: int
    ) -> Replay:
        """Split rows into roughly equal batches, ordered by the TIMESTAMP_NTZ column ``timestamp_col``."""
        unix_time = unix_seconds(ntz_to_timestamp(timestamp_col))
        probabilities = [index / num_batches for index in range(1, num_batches)]
        bounds = rows.select(unix_time.alias("second")).approxQuantile(
            "second", probabilities, 0.01
        )
        return cls(
            rows,
            sum((when(unix_time > bound, 1).otherwise(0) for bound in bounds), lit(0)),
            num_batches,
        )

    @classmethod
    def shuffled(
        cls, rows: DataFrame, num_batches: int, key_cols: tuple[str, ...] = ()
    ) -> Replay:
        """Assign rows to batches by hash. Rows with the same ``key_cols`` values arrive in the same batch."""
        return cls(
            rows,
            pmod(xxhash64(*key_cols or rows.columns), lit(num_batches)),
            num_batches,
        )

    def deliver(self, batch_index: int) -> DataFrame:
        """Publish the given batch to the source directory and return the streaming DataFrame."""
        spark, folder = self.spark, self._folder.path
        if files.exists(spark, f"{folder}/waiting/delivery={batch_index}"):
            files.publish(
                spark,
                f"{folder}/waiting/delivery={batch_index}",
                f"{folder}/arrived/{batch_index}",
            )
        return read_parquet_stream(spark, f"{folder}/arrived", self._schema)

    def close(self) -> None:
        self._folder.remove()


def run_replays(start_query: Callable[..., StreamingQuery], *replays: Replay) -> None:
    """Run a streaming job over replays, stopping it after each batch and resuming from its checkpoint."""
    # Size to the data: a query keeps one state store per shuffle partition regardless of row count.
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(
            max(replay.partitions for replay in replays)
        )
    }
    try:
        for batch_index in range(max(replay.deliveries for replay in replays)):
            with settings_for(replays[0].spark, shuffle_conf):
                query = start_query(
                    *(replay.deliver(batch_index) for replay in replays)
                )
            await_stream(query)
    finally:
        for replay in replays:
            replay.close()
