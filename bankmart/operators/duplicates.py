"""Duplicate detection, comparison and deduplication for versioned tables without constraints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnotnull

from bankmart.operators.constraints import find_duplicate_keys
from bankmart.operators.joins import skew_lookup_join
from bankmart.operators.merge import union_with_label
from bankmart.operators.ordering import ascending, top_n_per_key
from bankmart.operators.sizes import materialize_for_size_estimate


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key, ordered by the non-key columns so that the result is deterministic."""
    non_key_columns = [name for name in df.columns if name not in keys]
    if not non_key_columns:
        return df.distinct()
    return top_n_per_key(df, keys, ascending(non_key_columns), places=1).drop("place")


def find_duplicate_entities(df: DataFrame, key: str, version_column: str) -> DataFrame:
    """Return all rows, across versions, for each non-null key that is duplicated within a version."""
    duplicate_keys = (
        find_duplicate_keys(df.filter(isnotnull(key)), [key, version_column])
        .select(key)
        .distinct()
    )
    return skew_lookup_join(
        df, materialize_for_size_estimate(duplicate_keys), [key], "semi"
    )


def count_rows_by_side(**sides: DataFrame) -> DataFrame:
    """Count each distinct row's occurrences on each side, as ``<side>_rows``. Nulls are treated as equal."""
    combined = union_with_label("_side", sides)
    counts = (count_if(col("_side") == side).alias(f"{side}_rows") for side in sides)
    return combined.groupBy(combined.drop("_side").columns).agg(*counts)


def symmetric_difference(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """The distinct rows that only one side has: EXCEPT in both directions, in one shuffle."""
    return (
        count_rows_by_side(stored=stored, staged=staged)
        .filter("stored_rows = 0 OR staged_rows = 0")
        .select(stored.columns)
    )


def diff_by_key(stored: DataFrame, staged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys whose sets of distinct rows differ, as 'added', 'removed' or 'changed', with both row counts."""
    change_expr = "CASE WHEN stored_rows = 0 THEN 'added' WHEN staged_rows = 0 THEN 'removed' ELSE 'changed' END AS change"
    return (
        count_rows_by_side(stored=stored, staged=staged)
        .groupBy(*keys)
        .agg(
            expr("bool_or(stored_rows = 0 OR staged_rows = 0)").alias("differs"),
            F.sum("stored_rows").alias("stored_rows"),
            F.sum("staged_rows").alias("staged_rows"),
        )
        .filter("differs")
        .selectExpr(*keys, change_expr, "stored_rows", "staged_rows")
    )
