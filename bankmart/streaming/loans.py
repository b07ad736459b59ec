"""Incremental loan mart updates from the deal and loan holiday streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from bankmart.operators.joins import bloom_filter_by_keys
from bankmart.operators.merge import union_with_label
from bankmart.plans.loan_mart import DEAL_VERSION_KEY, with_holidays, with_products
from bankmart.session import run_concurrently
from bankmart.sources.scratch import materialize
from bankmart.sources.warehouse import Warehouse
from bankmart.streaming.sinks import (
    batch_table,
    read_batches,
    start_stream,
    write_batch,
)
from bankmart.tables import DEALS, HOLIDAYS, LOAN_MART, PRODUCTS, Table

SEEN_DEALS = batch_table("seen_deal", DEALS.fields, bucket_by=DEAL_VERSION_KEY)
SEEN_HOLIDAYS = batch_table("seen_holiday", HOLIDAYS.fields, bucket_by=DEAL_VERSION_KEY)
MATCHES = batch_table("loan_holiday_match", LOAN_MART.fields)


def match_deals_and_holidays(
    warehouse: Warehouse,
    deals: DataFrame,
    holidays: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Join deal versions to their holidays, appending a mart row to ``MATCHES`` once both sides have arrived.

    Matching rows can arrive arbitrarily far apart, so history can never be evicted. It is kept in tables
    rather than the state store, where a skewed deal key would land on a single executor. Each micro-batch
    joins new deals to all holidays, and new holidays to earlier deals. It reads only the affected history
    buckets and shuffles only candidate matches.
    """

    def read_join_candidates(
        history_table: Table, new_rows: DataFrame, batch_id: int
    ) -> DataFrame:
        return materialize(
            bloom_filter_by_keys(
                read_batches(warehouse, history_table, batch_id, around=new_rows),
                new_rows,
                DEAL_VERSION_KEY,
            )
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_deals, new_holidays = (
            materialize(
                batch_df.filter(col("feed") == table.name).select(table.columns)
            )
            for table in (DEALS, HOLIDAYS)
        )
        old_deals = read_join_candidates(SEEN_DEALS, new_holidays, batch_id)
        old_holidays = read_join_candidates(SEEN_HOLIDAYS, new_deals, batch_id)
        new_deal_matches = with_holidays(
            new_deals, old_holidays.unionByName(new_holidays), "inner"
        )
        matches = new_deal_matches.unionByName(
            with_holidays(old_deals, new_holidays, "inner")
        )
        run_concurrently(
            warehouse.spark,
            lambda: write_batch(
                warehouse,
                MATCHES,
                with_products(matches, warehouse.read(PRODUCTS)),
                batch_id,
            ),
            lambda: write_batch(warehouse, SEEN_DEALS, new_deals, batch_id),
            lambda: write_batch(warehouse, SEEN_HOLIDAYS, new_holidays, batch_id),
        )

    combined = union_with_label(
        "feed", {DEALS.name: deals, HOLIDAYS.name: holidays}
    ).dropna(subset=DEAL_VERSION_KEY)
    return start_stream(warehouse, MATCHES.name, combined, process_batch, every=every)
