"""Approximate aggregations using mergeable sketches, whose size is independent of the number of postings."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    unix_date,
    when,
)

from bankmart.functions.dates import month_start
from bankmart.operators import temporal
from bankmart.operators.joins import skew_lookup_join
from bankmart.plans.dimensions import build_account_history, build_account_timeline
from bankmart.plans.postings import get_booking_period, explode_legs
from bankmart.sources.scratch import materialize

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
HLL_LOG_REGISTERS = 14
# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Number of tasks that partially merge the frequency sketches before the final merge.
MERGE_FAN_IN = 256


def count_daily_activity(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count ``legs`` per ``on_date`` and open account, and add the ledger account as of that date."""
    counts = (
        explode_legs(postings)
        .groupBy(col("oper_date").alias("on_date"), "account_rk")
        .agg(count("*").alias("legs"))
    )
    versions = build_account_timeline(accounts, ["ledger_account"])
    return temporal.join_as_of(counts, versions, ["account_rk"], "on_date", "inner")


def estimate_active_accounts(
    postings: DataFrame, accounts: DataFrame, trailing_days: int = 30
) -> DataFrame:
    """Estimate distinct active accounts per ledger account, both daily and over a trailing window.

    The trailing count merges the daily sketches, which avoids rescanning postings for each window.
    """
    trailing_window = (
        Window.partitionBy("ledger_account")
        .orderBy(unix_date("on_date"))
        .rangeBetween(1 - trailing_days, 0)
    )
    return (
        count_daily_activity(postings, accounts)
        .groupBy("ledger_account", "on_date")
        .agg(hll_sketch_agg("account_rk", HLL_LOG_REGISTERS).alias("sketch"))
        .select(
            "ledger_account",
            "on_date",
            hll_sketch_estimate("sketch").alias("day_accounts"),
            hll_sketch_estimate(hll_union_agg("sketch").over(trailing_window)).alias(
                "trailing_accounts"
            ),
        )
    )


def estimate_debit_quantiles(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of debits per month and currency. Each is an observed amount."""
    group_keys = ["month_start", "currency_code"]
    versions = build_account_history(
        accounts, ["currency_code"], get_booking_period(postings)
    )
    with_amount = postings.filter("debet_amount IS NOT NULL").withColumnRenamed(
        "debet_account_rk", "account_rk"
    )
    debits = temporal.lookup_as_of(with_amount, versions, ["account_rk"], "oper_date")
    amounts = materialize(
        debits.select(
            month_start("oper_date").alias("month_start"),
            coalesce("currency_code", lit("unknown")).alias("currency_code"),
            "debet_amount",
        )
    )
    amount_as_double = col("debet_amount").cast("double")
    approx_quantiles = percentile_approx(
        amount_as_double, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    estimates = materialize(
        amounts.groupBy(*group_keys).agg(approx_quantiles.alias("estimates"))
    )
    # The sketch stores doubles, which lose precision on large amounts; a second pass recovers the exact decimals.
    decimal_quantiles = [
        F.min(
            when(amount_as_double >= col("estimates")[index], col("debet_amount"))
        ).alias(name)
        for index, name in enumerate(QUANTILES)
    ]
    return (
        skew_lookup_join(amounts, estimates, group_keys)
        .groupBy(*group_keys)
        .agg(count("*").alias("postings"), *decimal_quantiles)
    )


def find_heavy_hitter_accounts(postings: DataFrame, share: float = 0.002) -> DataFrame:
    """Return, per side, every account with at least ``share`` of the postings and none below ``share / 2``."""
    # A frequent-items sketch with n counters has an error below 3/n of the postings: here 0.15 * share.
    num_counters = math.ceil(20 / share)
    return (
        explode_legs(postings)
        .withColumn("merger", spark_partition_id() % MERGE_FAN_IN)
        .groupBy("side", "merger")
        .agg(
            expr(f"approx_top_k_accumulate(account_rk, {num_counters})").alias(
                "sketch"
            ),
            count("*").alias("postings"),
        )
        .groupBy("side")
        .agg(
            expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
            F.sum("postings").alias("postings"),
        )
        .selectExpr(
            "side",
            "postings",
            f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / share)}))",
        )
        .filter(col("count") >= 0.75 * share * col("postings"))
        .selectExpr("side", "item AS account_rk", "count AS estimated_postings")
    )
