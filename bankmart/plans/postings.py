"""Posting legs, rouble conversion, and the journals and samples derived from them.

A posting contains both legs: money moves from the debit account to the credit account, and each amount
is in its own account's currency.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lead, least, lit, xxhash64

from bankmart.functions.dates import month_start
from bankmart.functions.money import MONEY, RATE, SUBTOTAL, TOTAL, to_roubles, total
from bankmart.operators.joins import skew_lookup_join
from bankmart.operators.ordering import expand_copies, with_running_totals
from bankmart.operators.sizes import materialize_for_size_estimate
from bankmart.operators.temporal import lookup_as_of
from bankmart.periods import Period
from bankmart.plans.dimensions import build_account_history, with_rate

# Key shared by a posting and its reversal: both accounts, lower id first, and the amount on each.
TRANSFER_KEY = ("low_account_rk", "high_account_rk", "low_amount", "high_amount")


def get_booking_days(postings: DataFrame) -> list[date]:
    """Return the distinct booking dates in ascending order."""
    return sorted(
        row.oper_date for row in postings.select("oper_date").distinct().collect()
    )


def get_booking_period(postings: DataFrame) -> Period | None:
    """Return the booking date range, or None if there are no dates. Versions outside the range can be pruned."""
    first_date, last_date = postings.selectExpr(
        "min(oper_date)", "max(oper_date)"
    ).first()
    return first_date and Period(first_date, last_date)


def explode_legs(postings: DataFrame, *extra_columns: str) -> DataFrame:
    """Return two rows per posting, with ``oper_date``, ``side``, ``account_rk``, ``other_account_rk`` and ``amount``."""
    stack_expr = """stack(2,
        'credit', credit_account_rk, debet_account_rk, credit_amount,
        'debet', debet_account_rk, credit_account_rk, debet_amount
    ) AS (side, account_rk, other_account_rk, amount)"""
    return postings.selectExpr("oper_date", *extra_columns, stack_expr)


def convert_legs_to_roubles(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return each leg with its ledger account and rouble value as of the booking date, if its account was open then."""
    period = get_booking_period(postings)
    account_history = build_account_history(
        accounts, ["ledger_account", "currency_code", "currency_rk"], period
    )
    enriched_legs = lookup_as_of(
        explode_legs(postings), account_history, ["account_rk"], "oper_date", "inner"
    )
    return with_rate(enriched_legs, rates, "oper_date", period).select(
        "oper_date",
        "side",
        "account_rk",
        "other_account_rk",
        "ledger_account",
        "currency_code",
        "amount",
        coalesce("rate", lit(1)).cast(RATE).alias("rate"),
        to_roubles("amount").alias("amount_rub"),
    )


def with_rouble_values(
    postings: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    sides: Sequence[str],
    account_columns: Sequence[str] = (),
) -> DataFrame:
    """Add ``<side>_rub`` and the account's ``<side>_<column>`` attributes to every posting, for each of ``sides``.

    A leg whose account has no version on the booking date is converted at rate 1.
    """
    period = get_booking_period(postings)
    account_history = materialize_for_size_estimate(
        build_account_history(accounts, ["currency_rk", *account_columns], period)
    )
    df = postings
    for side in sides:
        side_history = account_history.withColumnsRenamed(
            {name: f"{side}_{name}" for name in ("account_rk", *account_columns)}
        )
        df = lookup_as_of(
            df, side_history, [f"{side}_account_rk"], "oper_date", key_source=postings
        )
        df_with_rate = with_rate(df, rates, "oper_date", period)
        df = df_with_rate.withColumn(
            f"{side}_rub", to_roubles(f"{side}_amount", SUBTOTAL)
        ).drop("currency_rk", "rate")
    return df


def build_statements(postings: DataFrame) -> DataFrame:
    """Number each account's legs by booking date and arrival time, with a running total of debits minus credits."""
    order_by = ["oper_date", "received_at", "side", "other_account_rk", "amount"]
    net_debit = expr("IF(side = 'debet', amount, -amount)")
    return with_running_totals(
        explode_legs(postings, "received_at"), ["account_rk"], order_by, net_debit
    ).select(
        "account_rk",
        col("row_no").alias("entry_no"),
        "oper_date",
        "side",
        "other_account_rk",
        "amount",
        col("running_total").cast(TOTAL).alias("running_net_debit"),
    )


def summarize_ledger_flows(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame
) -> DataFrame:
    """Aggregate posting counts and rouble amounts by month and ledger account pair. Closed accounts map to 'unknown'."""
    converted = with_rouble_values(
        postings, accounts, rates, ["debet", "credit"], ["ledger_account"]
    )
    return converted.groupBy(
        month_start("oper_date").alias("month_start"),
        coalesce("debet_ledger_account", lit("unknown")).alias("debet_ledger"),
        coalesce("credit_ledger_account", lit("unknown")).alias("credit_ledger"),
    ).agg(
        count("*").alias("postings"),
        *(total(name).alias(name) for name in ("debet_rub", "credit_rub")),
    )


def _find_reversal_candidates(postings: DataFrame) -> DataFrame:
    """Return postings whose ``TRANSFER_KEY`` may occur in both directions, with the direction in ``debits_low``.

    Few postings qualify, so this prefilter shuffles only a hash of the key. Collisions only add false positives.
    """
    transfers = (
        postings.filter(
            "debet_account_rk <> credit_account_rk AND debet_amount > 0 AND credit_amount > 0"
        )
        .selectExpr("*", "debet_account_rk < credit_account_rk AS debits_low")
        .selectExpr(
            "least(debet_account_rk, credit_account_rk) AS low_account_rk",
            "greatest(debet_account_rk, credit_account_rk) AS high_account_rk",
            "IF(debits_low, debet_amount, credit_amount) AS low_amount",
            "IF(debits_low, credit_amount, debet_amount) AS high_amount",
            "debits_low",
            "oper_date",
        )
        .withColumn("digest", xxhash64(*TRANSFER_KEY))
    )
    directions = transfers.groupBy("digest").agg(
        expr("min(debits_low) < max(debits_low) AS both_ways")
    )
    bidirectional_hashes = materialize_for_size_estimate(
        directions.filter("both_ways").select("digest")
    )
    return skew_lookup_join(transfers, bidirectional_hashes, ["digest"], "semi").drop(
        "digest"
    )


def match_reversals(postings: DataFrame) -> DataFrame:
    """Pair the n-th transfer between two accounts with the n-th reverse transfer of the same amounts.

    Transfers are counted per day and direction, so each day covers a range of sequence numbers. The start
    of a range in either direction begins a segment of pairs that share the same two dates. Each window
    partition therefore has at most two rows per day, regardless of how often a transfer repeats.
    """
    transfers = _find_reversal_candidates(postings)
    daily_counts = transfers.groupBy(*TRANSFER_KEY, "debits_low", "oper_date").agg(
        count("*").alias("postings")
    )
    transfer_window = Window.partitionBy(*TRANSFER_KEY)
    date_window = Window.partitionBy(*TRANSFER_KEY, "debits_low").orderBy("oper_date")
    sequence_window = transfer_window.orderBy("first_no")
    forward_count = expr("sum(IF(debits_low, postings, 0))").over(transfer_window)
    reverse_count = expr("sum(IF(debits_low, 0, postings))").over(transfer_window)
    pair_segments = (
        daily_counts.withColumn("pairs", least(forward_count, reverse_count))
        .filter("pairs > 0")
        .withColumn(
            "first_no", F.sum("postings").over(date_window) - col("postings") + 1
        )
        .filter("first_no <= pairs")
        .select(
            *TRANSFER_KEY,
            "first_no",
            (
                coalesce(lead("first_no").over(sequence_window), col("pairs") + 1)
                - col("first_no")
            ).alias("copies"),
            expr("max(IF(debits_low, oper_date, NULL))")
            .over(sequence_window)
            .alias("low_debited_on"),
            expr("max(IF(debits_low, NULL, oper_date))")
            .over(sequence_window)
            .alias("low_credited_on"),
        )
        .filter("copies > 0")
    )
    return expand_copies(pair_segments).selectExpr(
        *TRANSFER_KEY,
        "first_no + copy_no - 1 AS pair_no",
        "low_debited_on",
        "low_credited_on",
    )


def systematic_sample(
    postings: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    first_point: int = 500_000,
    interval: int = 1_000_000,
) -> DataFrame:
    """Draw a monetary-unit audit sample: select the posting at each sampling point of the cumulative debit total.

    Selection probability is proportional to rouble value, and postings of at least ``interval`` are always selected.
    """
    if not 0 < first_point <= interval:
        raise ValueError("the first sampling point must lie within the first interval")
    order_by = ["oper_date", "debet_account_rk", "credit_account_rk", "value_rub"]
    converted = with_rouble_values(
        postings.filter("debet_amount > 0"), accounts, rates, ["debet"]
    )
    population = (
        converted.withColumn("value_rub", col("debet_rub").cast(MONEY))
        .filter("value_rub > 0")
        .select(order_by)
    )

    def count_points_up_to(amount_expr: str) -> str:
        return f"({amount_expr} + {interval - first_point}) DIV {interval}"

    hits = expr(
        f"{count_points_up_to('running_total')} - {count_points_up_to('running_total - value_rub')}"
    )
    return (
        with_running_totals(population, [], order_by, col("value_rub"))
        .select(
            *order_by,
            col("running_total").cast(TOTAL).alias("cumulative_rub"),
            hits.alias("hits"),
        )
        .filter("hits > 0")
    )
