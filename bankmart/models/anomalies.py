"""Score how anomalous each posting is for its debit account, to help auditors prioritize reviews.

Each debit account is profiled by amount, arrival time and counterparty. Scoring is leave-one-out, so a
posting is excluded from its own account's baseline, and accounts with little history are smoothed towards
a bank-wide prior. Each score is a surprisal in nats, with 0 for the most typical posting, so the three
scores can be summed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    expr,
    get,
    greatest,
    lit,
    log,
    log1p,
    try_divide,
)

from bankmart.functions.money import TOTAL, zero_if_null
from bankmart.operators.joins import skew_lookup_join
from bankmart.plans.postings import with_rouble_values
from bankmart.sources.scratch import materialize

# Weight of the bank-wide prior, as a pseudo-count of postings.
PRIOR_POSTINGS = 3
# Variance floor for log amounts, so that deviating a few percent from a fixed amount is not anomalous.
MIN_VARIANCE = 0.01
# 4 six-hour buckets x weekday or weekend x whether the posting arrived on its booking date.
TIME_SLOTS = 16


def compute_anomaly_scores(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return each posting with its rouble value, three component scores and their sum, ``anomaly_score``."""
    slot_expr = "hour(received_at) DIV 6 + IF(weekday(oper_date) > 4, 4, 0) + IF(date(received_at) <> oper_date, 8, 0)"
    features = materialize(
        with_rouble_values(postings, accounts, rates, ["debet"]).selectExpr(
            "*", "log1p(abs(debet_rub)) AS size", f"int({slot_expr}) AS slot"
        )
    )
    pair_keys = ["debet_account_rk", "credit_account_rk"]
    pair_counts = materialize(
        features.groupBy(*pair_keys).agg((F.count("*") - 1).alias("paid_before"))
    )
    profiles = materialize(_build_account_profiles(features, pair_counts))
    mean, mean_square, *slot_counts = profiles.selectExpr(
        "coalesce(try_divide(sum(size_sum), sum(sizes)), 0)",
        "coalesce(try_divide(sum(size_squares), sum(sizes)), 0)",
        *(f"coalesce(sum(slots[{index}]), 0) + 1" for index in range(TIME_SLOTS)),
    ).first()

    with_pair_counts = skew_lookup_join(
        features, pair_counts.filter("paid_before > 0"), pair_keys
    )
    with_profiles = skew_lookup_join(
        with_pair_counts, profiles, ["debet_account_rk"], key_source=features
    )
    return with_profiles.select(
        *postings.columns,
        col("debet_rub").cast(TOTAL).alias("value_rub"),
        _score_amount(mean, mean_square - mean**2).alias("amount_score"),
        _score_timing([count / sum(slot_counts) for count in slot_counts]).alias(
            "timing_score"
        ),
        _score_payee().alias("counterparty_score"),
    ).withColumn(
        "anomaly_score", expr("amount_score + timing_score + counterparty_score")
    )


def _build_account_profiles(features: DataFrame, pair_counts: DataFrame) -> DataFrame:
    """Aggregate the counts and sums needed for leave-one-out statistics per debit account."""
    payee_counts = pair_counts.groupBy("debet_account_rk").agg(
        F.count("*").alias("payees")
    )
    account_stats = features.groupBy("debet_account_rk").agg(
        F.count("*").alias("paid"),
        F.count("size").alias("sizes"),
        F.sum("size").alias("size_sum"),
        expr("sum(size * size)").alias("size_squares"),
        expr(
            f"array({', '.join(f'count_if(slot = {index})' for index in range(TIME_SLOTS))})"
        ).alias("slots"),
    )
    return account_stats.join(payee_counts, "debet_account_rk")


def _score_amount(prior_mean: float, prior_variance: float) -> Column:
    """Score the log amount under a Student-t with four degrees of freedom, so it cannot dominate the other scores."""
    log_amount = col("size")
    other_count = col("sizes") - 1
    other_sum = col("size_sum") - log_amount
    squared_deviations = zero_if_null(
        col("size_squares") - log_amount**2 - try_divide(other_sum**2, other_count)
    )
    mean = try_divide(other_sum + prior_mean, other_count + 1)
    variance = greatest(
        (squared_deviations + PRIOR_POSTINGS * prior_variance)
        / (other_count + PRIOR_POSTINGS),
        lit(MIN_VARIANCE),
    )
    return zero_if_null(2.5 * log1p((log_amount - mean) ** 2 / variance / 4))


def _score_timing(prior_shares: list[float]) -> Column:
    """Score the rarity of the posting's time slot relative to the account's most frequent slot."""
    other_counts = [
        expr(f"slots[{index}] - int(slot = {index})") for index in range(TIME_SLOTS)
    ]
    weights = array(
        *(
            count + PRIOR_POSTINGS * share
            for count, share in zip(other_counts, prior_shares)
        )
    )
    return zero_if_null(log(array_max(weights) / get(weights, "slot")))


def _score_payee() -> Column:
    """Score the payee's rarity relative to the account's average payee, since some accounts routinely pay new ones."""
    payment_count = zero_if_null("paid_before")
    other_payee_count = col("payees") - (payment_count == 0).cast("int")
    mean_payment_count = zero_if_null(try_divide(col("paid") - 1, other_payee_count))
    return greatest(
        log(greatest(mean_payment_count, lit(1)) / (payment_count + 1)), lit(0.0)
    )
