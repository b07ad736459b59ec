"""Streaming queries that replay the exported tables in batches, restarting the job after each batch."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from bankmart.queries.defaults import QUARTER, create_scratch_warehouse
from bankmart.sources.deliveries import read_delivery
from bankmart.sources.warehouse import Warehouse
from bankmart.streaming import accounts, loans, monitors, postings
from bankmart.streaming.feeds import Replay, run_replays
from bankmart.streaming.sinks import read_batches, read_latest
from bankmart.tables import ACCOUNTS, DEALS, HOLIDAYS, POSTINGS, TURNOVER

DELIVERIES = 3
BUCKETS = 4


def _create_bucketed_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = create_scratch_warehouse(spark, data_dir)
    warehouse.use_buckets(BUCKETS)
    return warehouse


def _replay_posting_feed(
    spark: SparkSession, data_dir: str, job: Callable[..., StreamingQuery]
) -> Warehouse:
    warehouse = _create_bucketed_warehouse(spark, data_dir)
    run_replays(
        partial(job, warehouse),
        Replay.by_arrival(warehouse.read(POSTINGS), "received_at", DELIVERIES),
    )
    return warehouse


def stream_account_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the turnover mart updated incrementally from the posting feed, including late postings."""
    return _replay_posting_feed(spark, data_dir, postings.maintain_turnover).read(
        TURNOVER
    )


def stream_account_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's latest published position: its 2017 closing balance plus subsequent postings."""
    job = partial(postings.track_positions, opening_day=QUARTER.eve)
    return read_latest(_replay_posting_feed(spark, data_dir, job), postings.POSITIONS)


def stream_posting_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored postings after deduplicating records resent by the source."""
    return read_batches(
        _replay_posting_feed(spark, data_dir, postings.store_without_copies),
        postings.DISTINCT_POSTINGS,
    )


def stream_arrival_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posting volume, late-arrival and missing-amount metrics over one-hour sliding windows."""
    return read_latest(
        _replay_posting_feed(spark, data_dir, monitors.monitor_arrivals),
        monitors.ARRIVALS,
    )


def stream_debit_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bursts of ten or more debits from one account, using a five-minute session gap."""
    return monitors.read_debit_bursts(
        _replay_posting_feed(spark, data_dir, monitors.watch_debit_bursts)
    )


def stream_account_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account table after upserting complete files that arrive out of order."""
    warehouse = _create_bucketed_warehouse(spark, data_dir)
    records = read_delivery(spark, data_dir, [ACCOUNTS]).filter(
        col("target_table") == ACCOUNTS.name
    )
    run_replays(
        partial(accounts.upsert_arriving_accounts, warehouse),
        Replay.shuffled(records, DELIVERIES, ("file_no",)),
    )
    return warehouse.read(ACCOUNTS)


def stream_deal_holiday_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the deal and holiday streams and return the loan mart rows that have a loan holiday."""
    warehouse = _create_bucketed_warehouse(spark, data_dir)
    feeds = [
        Replay.shuffled(warehouse.read(table), DELIVERIES)
        for table in (DEALS, HOLIDAYS)
    ]
    run_replays(partial(loans.match_deals_and_holidays, warehouse), *feeds)
    return read_batches(warehouse, loans.MATCHES)
