"""Streaming jobs that maintain turnover, account positions and deduplicated postings.

These jobs use no watermark, because late postings must always be counted. In each job, ``every`` is the
trigger interval, such as "1 minute"; if omitted, the job processes all available data and stops.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, expr, lit
from pyspark.sql.streaming import StreamingQuery

from bankmart.functions.money import SUBTOTAL, TOTAL, zero_if_null, apply_sign, total
from bankmart.operators.joins import prefilter_by_keys, bloom_filter_by_keys
from bankmart.operators.merge import update_matching_rows
from bankmart.periods import Period
from bankmart.plans.dimensions import get_account_signs
from bankmart.plans.postings import get_booking_days, explode_legs
from bankmart.plans.turnover import update_daily_sums, convert_sums_to_roubles
from bankmart.sources.scratch import materialize
from bankmart.sources.warehouse import Warehouse
from bankmart.streaming.sinks import (
    batch_table,
    materialize_once_per_batch,
    read_batches,
    start_stream,
    write_batch,
)
from bankmart.tables import (
    ACCOUNTS,
    DATE,
    ID,
    POSTING_EXTRACT,
    RATES,
    SNAPSHOTS,
    TURNOVER,
    Field,
)

POSITIONS = batch_table(
    "account_position",
    [
        Field("account_rk", ID),
        Field("legs", ID),
        Field("last_oper_date", DATE),
        Field("net_debit", TOTAL),
        Field("position", TOTAL),
    ],
    key=("account_rk",),
)
DISTINCT_POSTINGS = batch_table(
    "distinct_posting",
    POSTING_EXTRACT.fields,
    by_day="oper_date",
    bucket_by=("credit_account_rk", "debet_account_rk"),
)


def maintain_turnover(
    warehouse: Warehouse, postings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally add streamed postings to the existing totals in the turnover mart.

    The mart itself serves as the state: each micro-batch is added to the account-currency totals of the
    affected dates and accounts. The full totals are then converted to roubles, so rounding does not depend
    on batch boundaries. Other rows are unchanged, and other buckets are neither read nor written.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        days = get_booking_days(batch_df)
        if not days:
            return
        batch_keys = materialize(
            explode_legs(batch_df)
            .selectExpr("oper_date AS on_date", "account_rk")
            .distinct()
        )
        accounts = prefilter_by_keys(
            warehouse.around(ACCOUNTS, batch_keys).rows, batch_keys, ["account_rk"]
        )
        rates = warehouse.read(RATES)
        period = Period.spanning(days)
        target = warehouse.around(TURNOVER, batch_keys)
        rows = update_matching_rows(
            target.rows,
            batch_keys,
            lambda df: convert_sums_to_roubles(
                update_daily_sums(df, batch_df), accounts, rates, period
            ),
        )
        warehouse.replace_region(
            target, materialize_once_per_batch(warehouse, TURNOVER.name, batch_id, rows)
        )

    return start_stream(
        warehouse,
        TURNOVER.name,
        postings.select(POSTING_EXTRACT.columns),
        process_batch,
        every=every,
    )


def track_positions(
    warehouse: Warehouse,
    postings: DataFrame,
    opening_day: date,
    every: str | None = None,
) -> StreamingQuery:
    """Write each affected account's ``opening_day`` snapshot balance plus later postings to ``POSITIONS``."""
    account_totals = (
        explode_legs(postings.filter(col("oper_date") > opening_day))
        .groupBy("account_rk")
        .agg(
            count("*").alias("legs"),
            F.max("oper_date").alias("last_oper_date"),
            total(expr("IF(side = 'debet', amount, -amount)"), SUBTOTAL).alias(
                "net_debit"
            ),
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = materialize(batch_df)
        snapshot, accounts = (
            prefilter_by_keys(rows, updates, ["account_rk"])
            for rows in (
                warehouse.read(SNAPSHOTS, [opening_day]),
                warehouse.around(ACCOUNTS, updates).rows,
            )
        )
        enriched = updates.join(snapshot, "account_rk", "left").join(
            get_account_signs(accounts), "account_rk", "left"
        )
        position = zero_if_null("balance_out") + apply_sign(
            col("sign"), col("net_debit")
        )
        write_batch(
            warehouse, POSITIONS, enriched.withColumn("position", position), batch_id
        )

    return start_stream(
        warehouse, POSITIONS.name, account_totals, process_batch, "update", every
    )


def store_without_copies(
    warehouse: Warehouse, postings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Deduplicate postings across all micro-batches and append the new ones to ``DISTINCT_POSTINGS``.

    Duplicates can arrive arbitrarily late, so a state store would have to mirror the whole table. Instead, each
    batch is checked against the table's matching dates and buckets, shuffling only candidate duplicates.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing = bloom_filter_by_keys(
            read_batches(
                warehouse, DISTINCT_POSTINGS, before=batch_id, around=batch_df
            ),
            batch_df,
            batch_df.columns,
        )
        combined = batch_df.withColumn("is_new", lit(True)).unionByName(
            existing.withColumn("is_new", lit(False))
        )
        new_postings = (
            combined.groupBy(batch_df.columns)
            .agg(bool_and("is_new").alias("is_new"))
            .filter("is_new")
        )
        write_batch(warehouse, DISTINCT_POSTINGS, new_postings, batch_id)

    return start_stream(
        warehouse,
        DISTINCT_POSTINGS.name,
        postings.select(POSTING_EXTRACT.columns),
        process_batch,
        every=every,
    )
