"""Estimate DataFrame sizes from plan statistics and file metadata to tune broadcasts and shuffles."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from itertools import accumulate
from math import ceil

from pyspark.sql import DataFrame

from bankmart.session import settings_for, get_shuffle_partitions
from bankmart.sources import files
from bankmart.sources.scratch import materialize

# Measured in compressed bytes on disk; the data is several times larger in memory.
BYTES_PER_PARTITION = 16 << 20
# Repetitive data compresses very well, so size on disk alone is not a safe broadcast limit.
MAX_BROADCAST_ROWS = 1_000_000
# Sorting this many rows with a few numeric columns takes 200 to 300 MB.
SORTED_ROWS_PER_TASK = 2_000_000
# Maximum number of files sampled for a row count estimate. Affects only partitioning, never which rows are read.
COUNTED_FILES = 128


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is derived from the input file sizes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_within_broadcast_threshold(rows: DataFrame) -> bool:
    """Whether the planner takes the rows to be within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether ``rows`` is within the broadcast threshold and its input files within ``MAX_BROADCAST_ROWS``."""
    if not is_within_broadcast_threshold(rows):
        return False
    row_counts = files.parquet_row_counts(rows.sparkSession, rows.inputFiles())
    return all(
        running_total <= MAX_BROADCAST_ROWS for running_total in accumulate(row_counts)
    )


def should_prefilter(large_df: DataFrame, small_df: DataFrame) -> bool:
    """Return whether only ``small_df`` can be broadcast, making it worth prefiltering ``large_df`` by its keys."""
    return not fits_broadcast(large_df) and fits_broadcast(small_df)


def materialize_for_size_estimate(rows: DataFrame) -> DataFrame:
    """Return ``rows``, materialized if needed for a reliable size estimate.

    The optimizer assumes an aggregate is about as large as its input. If that estimate would prevent a
    broadcast, the rows are written out so that the actual file sizes are used instead.
    """
    return rows if fits_broadcast(rows) else materialize(rows)


def rows_read(rows: DataFrame) -> int:
    """Estimate the row count of the input files of ``rows`` from their Parquet footers."""
    paths = sorted(rows.inputFiles())
    sampled_paths = random.Random(0).sample(paths, min(len(paths), COUNTED_FILES))
    return (
        sum(files.parquet_row_counts(rows.sparkSession, sampled_paths))
        * len(paths)
        // max(len(sampled_paths), 1)
    )


def estimate_sort_tasks(rows: float) -> int:
    """Estimate how many tasks are needed to sort the given number of rows in memory."""
    return max(ceil(rows / SORTED_ROWS_PER_TASK), 1)


def make_repartitioner(
    rows: DataFrame, *keys: str, sorts: int
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that repartitions by ``keys``, sized to hold ``rows`` in ``sorts`` sorts and buffers.

    Spark coalesces small shuffle partitions for a window but never splits large ones. For large inputs the
    partition count is therefore derived from the input row count rather than the session setting.
    """
    spark = rows.sparkSession
    num_tasks = (
        1
        if is_within_broadcast_threshold(rows)
        else estimate_sort_tasks(sorts * rows_read(rows))
    )
    if num_tasks > min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    ):
        return lambda df: df.repartition(num_tasks, *keys)
    return lambda df: df.repartition(*keys)


def aggregation_settings_scope(
    rows: DataFrame, groups_per_row: int = 1
) -> AbstractContextManager[None]:
    """Temporarily raise scan and shuffle parallelism to fit the number of groups that ``rows`` can produce.

    Only session settings can size both the partial and the final aggregation. ``make_repartitioner`` would
    shuffle before the partial aggregation and send all rows of a hot key to one task. The settings are
    session-wide, so do not use these scopes concurrently.
    """
    return settings_for(
        rows.sparkSession, _get_aggregation_settings(rows, groups_per_row)
    )


@contextmanager
def sized_to_read(*tables: DataFrame) -> Iterator[None]:
    """Apply ``aggregation_settings_scope`` to a job that shuffles ``tables`` unaggregated, sized for the largest.

    Spark splits a scan by compressed size, but a task that writes over 200 shuffle partitions buffers its rows in a sort.
    """
    with ExitStack() as stack:
        for df in tables:
            stack.enter_context(aggregation_settings_scope(df))
        yield


def run_sized_aggregation(
    rows: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    groups_per_row: int = 1,
) -> DataFrame:
    """Apply ``aggregate`` to ``rows``. If session parallelism is too low, materialize the result with more tasks."""
    settings = _get_aggregation_settings(rows, groups_per_row)
    with settings_for(rows.sparkSession, settings):
        return materialize(aggregate(rows)) if settings else aggregate(rows)


def _get_aggregation_settings(rows: DataFrame, groups_per_row: int) -> dict[str, str]:
    """Return the overrides for ``aggregation_settings_scope``, or an empty dict if parallelism is sufficient."""
    spark = rows.sparkSession
    num_tasks = (
        1
        if is_within_broadcast_threshold(rows)
        else estimate_sort_tasks(groups_per_row * rows_read(rows))
    )
    scan_tasks = int(
        spark.conf.get("spark.sql.files.minPartitionNum", None)
        or spark.sparkContext.defaultParallelism
    )
    if num_tasks <= min(scan_tasks, get_shuffle_partitions(spark)):
        return {}
    return {
        "spark.sql.files.minPartitionNum": str(max(num_tasks, scan_tasks)),
        "spark.sql.shuffle.partitions": str(
            max(num_tasks, get_shuffle_partitions(spark))
        ),
        # Prevent adaptive query execution from coalescing the partitions again.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(BYTES_PER_PARTITION),
    }


def estimate_partition_count(rows: DataFrame) -> int:
    """Return a partition count for stages Spark cannot resize at runtime: the session's, or fewer for small inputs."""
    spark = rows.sparkSession
    target_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimate_size_bytes(rows) // BYTES_PER_PARTITION,
    )
    return min(get_shuffle_partitions(spark), target_partitions)
