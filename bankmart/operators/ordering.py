"""Row numbering, running totals and sorting that avoid sending a skewed key to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    expr,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from bankmart.functions.money import SUBTOTAL, zero_if_null
from bankmart.operators.joins import salt
from bankmart.session import get_shuffle_partitions
from bankmart.sources.scratch import materialize

COPIES_PER_CHUNK = 1_000


def ascending(columns: Sequence[str]) -> list[Column]:
    """Return ascending sort expressions with nulls last (Spark defaults to nulls first)."""
    return [asc_nulls_last(name) for name in columns]


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], places: int
) -> DataFrame:
    """Return the top ``places`` rows per key, numbered as ``place``. Spark limits each group before the shuffle."""
    ranked = df.withColumn(
        "place", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col("place") <= places)


def count_copies(df: DataFrame) -> DataFrame:
    """The distinct rows, with the number of ``copies`` of each."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def expand_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, numbered as ``copy_no`` from 1. Large counts are split across tasks."""
    chunks = df.withColumn(
        "_chunk", expr(f"explode(sequence(1L, copies, {COPIES_PER_CHUNK}L))")
    )
    copy_numbers = expr(
        f"explode(sequence(_chunk, least(_chunk + {COPIES_PER_CHUNK - 1}, copies)))"
    )
    repartitioned = chunks.repartition(
        get_shuffle_partitions(df.sparkSession), *chunks.columns
    )
    return repartitioned.withColumn("copy_no", copy_numbers).drop("_chunk")


def sort_with_salt(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sort ascending with nulls last, breaking ties with a salt so that a skewed value can span partitions."""
    return (
        df.withColumn("_salt", salt(df))
        .orderBy(*ascending(columns), "_salt")
        .drop("_salt")
    )


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], amount: Column
) -> DataFrame:
    """Add ``row_no`` and ``running_total`` of ``amount`` per key (or overall), ascending with nulls last.

    A plain window would send all rows of a key to one task. Instead, rows are range-partitioned into evenly
    sized blocks, and running totals are computed per block and offset by the totals of preceding blocks.
    The blocks are materialized because their boundaries come from sampling and must be the same for both
    steps. Null amounts count as 0.
    """
    keys = list(keys) or ["_overall"]
    blocks = materialize(
        df.withColumns({"_overall": lit(True), "_salt": salt(df)})
        .repartitionByRange(*ascending([*keys, *order_by, "_salt"]))
        .drop("_salt")
        .withColumn("_block", spark_partition_id())
    )
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a block's first key can appear in preceding blocks, so there is at most one offset row per block.
    offsets = (
        blocks.groupBy(*keys, "_block")
        .agg(count("*").alias("_rows"), F.sum(amount).alias("_total"))
        .withColumns(
            {name: F.sum(name).over(preceding_blocks) for name in ("_rows", "_total")}
        )
        .filter("_rows > 0")
        .select(
            struct(*keys, "_block").alias("_part"),
            "_rows",
            col("_total").cast(SUBTOTAL),
        )
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(*ascending(order_by))
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        blocks.repartitionById(get_shuffle_partitions(df.sparkSession), "_block")
        .withColumns(
            {
                "_row_here": row_number().over(running_window),
                "_total_here": F.sum(amount).over(running_window),
            }
        )
        .join(broadcast(offsets), struct(*keys, "_block") == col("_part"), "left")
        .select(
            *df.columns,
            (zero_if_null("_rows") + col("_row_here")).alias("row_no"),
            (zero_if_null("_total") + zero_if_null("_total_here"))
            .cast(SUBTOTAL)
            .alias("running_total"),
        )
    )
