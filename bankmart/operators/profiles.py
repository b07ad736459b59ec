"""Exact table profiling. Values are pre-aggregated before any shuffle, so skewed values add no extra cost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, expr, lit


def profile_keys(
    df: DataFrame, key: str, version_column: str, min_rows: int = 1
) -> DataFrame:
    """Count rows and distinct non-null keys per version.

    Low counts indicate a missing load, and a difference between the two indicates duplicates.
    If a ``copies`` column is present, each row is weighted by it.
    """
    row_count = F.sum("copies") if "copies" in df.columns else count("*")
    counts = df.groupBy(version_column).agg(
        row_count.alias("row_count"), count_distinct(key).alias("key_count")
    )
    return counts.filter(col("row_count") >= min_rows)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row count, null count, distinct count and the count of its most frequent value."""
    string_df = df.select([col(name).cast("string") for name in df.columns])
    unpivoted = string_df.unpivot([], None, "column_name", "value")
    counts = unpivoted.groupBy("column_name", "value").agg(count("*").alias("n"))
    # Add a zero-count row per column so that every column appears even if the table is empty.
    zero_counts = df.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(df.columns)), lit(None), lit(0)
    )
    return (
        counts.union(zero_counts)
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("row_count"),
            expr("sum(IF(value IS NULL, n, 0))").alias("null_count"),
            count("value").alias("distinct_count"),
            expr("max(IF(value IS NULL, 0, n))").alias("top_count"),
        )
    )


def find_orphan_keys(
    child_df: DataFrame, foreign_keys: list[str], parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return the non-null ``foreign_keys`` values with no matching parent, and the row count for each."""
    references = child_df.unpivot(
        [], foreign_keys, "source_column", "missing_id"
    ).filter("missing_id IS NOT NULL")
    counts = references.groupBy("source_column", "missing_id").agg(
        count("*").alias("row_count")
    )
    parent_ids = parent_df.select(col(parent_key).alias("missing_id")).distinct()
    return counts.join(parent_ids, "missing_id", "anti").select(counts.columns)
