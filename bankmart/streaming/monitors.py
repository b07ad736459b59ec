"""Arrival-time monitoring of the posting stream.

These jobs use no watermarks, because out-of-order postings must always be counted. Rows with a null
``received_at`` cannot be assigned to a window and are ignored.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    floor,
    isnull,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from bankmart.functions.dates import ntz_to_timestamp, timestamp_to_ntz, seconds_between
from bankmart.functions.money import TOTAL, total
from bankmart.operators.merge import update_matching_rows
from bankmart.sources.scratch import materialize
from bankmart.sources.warehouse import Warehouse
from bankmart.streaming.sinks import (
    batch_table,
    materialize_once_per_batch,
    start_stream,
    write_batch,
)
from bankmart.tables import DATE, ID, INT, TIME, Field, Table

ARRIVALS = batch_table(
    "posting_arrivals",
    [
        Field("window_start", TIME),
        Field("postings", ID),
        Field("late_postings", ID),
        Field("max_delay_days", INT),
        Field("incomplete", ID),
    ],
    key=("window_start",),
)

ACCOUNT_COLUMN = "debet_account_rk"
_SESSION_FIELDS = (
    Field(ACCOUNT_COLUMN, ID),
    Field("first_at", TIME),
    Field("last_at", TIME),
    Field("postings", ID),
    Field("debet_amount", TOTAL),
)
# Short sessions are kept too, because a late posting may merge them with other sessions.
SESSIONS = Table(
    "live",
    "debit_session",
    (*_SESSION_FIELDS, Field("changed_in", ID), Field("last_day", DATE)),
    partition_by=("last_day",),
    bucket_by=(ACCOUNT_COLUMN,),
)
ALERTS = batch_table("debit_burst_alert", _SESSION_FIELDS)

SESSION_GAP_SECONDS = 300
MIN_BURST_POSTINGS = 10


def monitor_arrivals(
    warehouse: Warehouse, postings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Write volume, lateness and null-amount metrics to ``ARRIVALS`` for one-hour windows sliding every 30 minutes.

    State grows by 48 windows per day regardless of volume.
    """
    delay_days = datediff(col("received_at").cast("date"), "oper_date")
    metrics = (
        postings.withColumn("arrival", ntz_to_timestamp("received_at"))
        .groupBy(F.window("arrival", "60 minutes", "30 minutes"))
        .agg(
            count("*").alias("postings"),
            count_if(delay_days > 0).alias("late_postings"),
            F.max(delay_days).alias("max_delay_days"),
            count_if(isnull("debet_amount") | isnull("credit_amount")).alias(
                "incomplete"
            ),
        )
        .withColumn("window_start", timestamp_to_ntz("window.start"))
        .drop("window")
    )
    return start_stream(
        warehouse,
        ARRIVALS.name,
        metrics,
        partial(write_batch, warehouse, ARRIVALS),
        "update",
        every,
    )


def watch_debit_bursts(
    warehouse: Warehouse,
    postings: DataFrame,
    max_pause_seconds: int = SESSION_GAP_SECONDS,
    min_postings: int = MIN_BURST_POSTINGS,
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize each account's debits, starting a new session after a gap longer than ``max_pause_seconds``.

    ``SESSIONS`` holds both open and closed sessions. Each micro-batch appends to ``ALERTS`` the sessions it
    created or extended that have at least ``min_postings`` postings. It reads only the affected buckets,
    starting from the date of its earliest posting minus the session gap.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        single_posting_sessions = batch_df.filter("received_at IS NOT NULL").selectExpr(
            "*",
            "received_at AS first_at",
            "received_at AS last_at",
            "1L AS postings",
            f"{batch_id}L AS changed_in",
        )
        # Postings in one slot always share a session, so pre-aggregate by slot to shrink hot keys before windowing.
        time_slot = floor(
            unix_seconds(ntz_to_timestamp("received_at")) / max_pause_seconds
        )
        new_sessions = materialize(
            _aggregate_sessions(single_posting_sessions, time_slot)
        )
        if (min_ts := new_sessions.agg(F.min("first_at")).first()[0]) is None:
            return
        accounts = new_sessions.select(ACCOUNT_COLUMN).distinct()
        target = warehouse.around(
            SESSIONS,
            accounts,
            since=(min_ts - timedelta(seconds=max_pause_seconds)).date(),
        )
        rows = update_matching_rows(
            target.rows,
            accounts,
            lambda df: _merge_sessions(df.union(new_sessions), max_pause_seconds),
        )
        rows = materialize_once_per_batch(warehouse, SESSIONS.name, batch_id, rows)
        warehouse.replace_region(target, rows)
        write_batch(
            warehouse,
            ALERTS,
            rows.filter(f"changed_in = {batch_id} AND postings >= {min_postings}"),
            batch_id,
        )

    debits = postings.select(ACCOUNT_COLUMN, "debet_amount", "received_at")
    return start_stream(warehouse, SESSIONS.name, debits, process_batch, every=every)


def read_debit_bursts(
    warehouse: Warehouse, min_postings: int = MIN_BURST_POSTINGS
) -> DataFrame:
    """Return all sessions with at least ``min_postings`` postings, including open sessions."""
    return (
        warehouse.read(SESSIONS)
        .filter(col("postings") >= min_postings)
        .drop("changed_in", "last_day")
    )


def _aggregate_sessions(partial_sessions: DataFrame, session_key: Column) -> DataFrame:
    """Aggregate partial sessions by account and ``session_key``, returning the columns of ``SESSIONS``."""
    aggregated = partial_sessions.groupBy(ACCOUNT_COLUMN, session_key).agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("postings").alias("postings"),
        total("debet_amount").alias("debet_amount"),
        F.max("changed_in").alias("changed_in"),
    )
    return aggregated.withColumn("last_day", col("last_at").cast(DATE)).select(
        SESSIONS.columns
    )


def _merge_sessions(sessions: DataFrame, max_pause_seconds: int) -> DataFrame:
    """Merge each account's sessions that overlap or are at most ``max_pause_seconds`` apart."""
    window = Window.partitionBy(ACCOUNT_COLUMN).orderBy("first_at")
    previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new = seconds_between(previous_end, col("first_at")) > max_pause_seconds
    sessionized = sessions.withColumn("is_new", is_new).withColumn(
        "session", count_if("is_new").over(window)
    )
    return _aggregate_sessions(sessionized, col("session"))
