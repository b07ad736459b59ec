"""Upsert and union of DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from bankmart.operators.joins import skew_lookup_join
from bankmart.operators.sizes import should_prefilter

_MIN_SEQUENCE = -(2**63)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union like ``union_all``, adding a leading column with the name of each row's source DataFrame."""
    return union_all(
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def update_matching_rows(
    target: DataFrame, keys_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to the rows of ``target`` that match ``keys_df``, leaving the rest unchanged.

    If there are few keys, unmatched rows pass through without a shuffle.
    """
    matched, unmatched = (
        skew_lookup_join(target, keys_df, keys_df.columns, how)
        for how in ("semi", "anti")
    )
    return unmatched.unionByName(transform(matched))


def upsert(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    sequence_column: str | None = None,
    present_fields_column: str | None = None,
) -> DataFrame:
    """Upsert ``updates`` into ``target``: insert new keys and overwrite matched rows, including with nulls.

    Columns missing from ``updates`` keep their target value. Multiple batches can be applied at once:
    ``sequence_column`` orders them, and ``present_fields_column`` holds an array of the columns present in
    each row's batch. Within a batch, rows with the same key must be identical.

    The merge is a single aggregation, so a frequently updated key is partially aggregated before the shuffle.
    """

    def get_latest_value(name: str) -> Column:
        is_present = (
            f"array_contains({present_fields_column}, '{name}')"
            if present_fields_column
            else str(name in updates.columns)
        )
        return expr(
            f"max_by({name}, IF(_is_stored OR {is_present}, _sequence, NULL)) AS {name}"
        )

    def merge_updates(df: DataFrame) -> DataFrame:
        existing = df.selectExpr(
            "*", "true AS _is_stored", f"{_MIN_SEQUENCE}L AS _sequence"
        )
        incoming = updates.selectExpr(
            "*", "false AS _is_stored", f"{sequence_column or 0} AS _sequence"
        )
        values = [get_latest_value(name) for name in target.columns if name not in keys]
        return (
            union_all([existing, incoming])
            .groupBy(*keys)
            .agg(F.max("_sequence"), *values)
            .select(target.columns)
        )

    # Prefiltering only avoids shuffling unmatched rows; the merge would leave them unchanged anyway.
    updated_keys = updates.select(*keys)
    return (
        update_matching_rows(target, updated_keys, merge_updates)
        if should_prefilter(target, updated_keys)
        else merge_updates(target)
    )
