"""Lookup joins that broadcast tables of known size to avoid shuffling a corpus-sized table."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit

from bankmart.operators.joins import join_on, skew_lookup_join
from bankmart.sources.scratch import ScratchFolder

# Uncompressed sizes: the broadcast threshold, and a hash table row with a few numeric columns.
BROADCAST_BYTES = 64 << 20
ROW_BYTES = 64


class LookupTable(NamedTuple):
    """A materialized DataFrame and its measured size. ``rows`` may be replaced by any DataFrame that is no larger."""

    rows: DataFrame
    size: int

    @classmethod
    def store(cls, rows: DataFrame, extra_bytes: Column | int = 0) -> LookupTable:
        """Materialize ``rows`` and measure their size. ``extra_bytes`` is the per-row size of strings and arrays."""
        stored_df, metrics = ScratchFolder(rows.sparkSession).store_observed(
            rows, size=F.sum(lit(ROW_BYTES) + extra_bytes)
        )
        return cls(stored_df, metrics["size"] or 0)

    def joined_to(
        self, fact_df: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join to ``fact_df`` with a broadcast join if the lookup is small enough, else a skew-aware shuffle join."""
        if self.size <= BROADCAST_BYTES:
            return join_on(fact_df, broadcast(self.rows), keys, how)
        return skew_lookup_join(fact_df, self.rows, keys, how)
