"""Daily turnover: debit and credit totals per account, in the account currency and in roubles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lit
from pyspark.sql.types import DecimalType

from bankmart.functions.dates import month_start
from bankmart.functions.money import (
    MONEY,
    shuffle_with_compact_amounts,
    to_roubles,
    total,
)
from bankmart.operators import temporal
from bankmart.operators.ordering import top_n_per_key
from bankmart.operators.sizes import run_sized_aggregation, estimate_sort_tasks
from bankmart.periods import Period
from bankmart.plans.dimensions import (
    account_spans,
    build_account_timeline,
    rate_spans,
    with_account,
    with_rate,
)
from bankmart.sources.scratch import materialize
from bankmart.tables import TURNOVER

# Maximum number of turnover rows that one posting can produce.
LEGS_PER_POSTING = 2


def _amounts_by_account(postings: DataFrame) -> DataFrame:
    unpivot_expr = """stack(2, credit_account_rk, credit_amount, NULL, debet_account_rk, NULL, debet_amount)
        AS (account_rk, credit_amount, debet_amount)"""
    return postings.selectExpr("oper_date AS on_date", unpivot_expr)


def _sum_amounts(
    amounts: DataFrame, result_type: DecimalType, keys: Sequence[str] = TURNOVER.key
) -> DataFrame:
    sum_exprs = [
        total(name, result_type).alias(name)
        for name in ("credit_amount", "debet_amount")
    ]
    return amounts.groupBy(*keys).agg(*sum_exprs)


def compute_daily_sums(
    postings: DataFrame, result_type: DecimalType = MONEY
) -> DataFrame:
    """Sum amounts per ``on_date`` and account in the account currency. A side with no postings sums to 0.

    Both legs share one scan and one aggregation, and map-side partial aggregation handles hot accounts.
    Sums of large inputs are materialized unless the caller runs within ``aggregation_settings_scope``.
    """
    return run_sized_aggregation(
        postings,
        lambda df: _sum_amounts(_amounts_by_account(df), result_type),
        LEGS_PER_POSTING,
    )


def update_daily_sums(turnover: DataFrame, postings: DataFrame) -> DataFrame:
    """Add new postings to the account-currency daily sums of existing turnover rows."""
    amounts = _amounts_by_account(postings)
    return _sum_amounts(amounts.unionByName(turnover.select(amounts.columns)), MONEY)


def convert_sums_to_roubles(
    sums: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    period: Period | None = None,
    open_ended_rates: bool = False,
    account_columns: Sequence[str] = (),
) -> DataFrame:
    """Build turnover rows from ``compute_daily_sums`` output, converting each sum at the day's rate and rounding once.

    An account with no effective version that day keeps its row and is converted at rate 1.
    """
    with_currency = with_account(
        sums, accounts, ["currency_rk", *account_columns], "on_date", period
    )
    return _apply_rates(with_currency, rates, period, open_ended_rates, account_columns)


def _apply_rates(
    with_currency: DataFrame,
    rates: DataFrame,
    period: Period | None,
    open_ended_rates: bool,
    account_columns: Sequence[str] = (),
) -> DataFrame:
    return (
        with_rate(with_currency, rates, "on_date", period, open_ended_rates)
        .withColumns(
            {
                f"{side}_amount_rub": to_roubles(f"{side}_amount")
                for side in ("credit", "debet")
            }
        )
        .select(*TURNOVER.columns, *account_columns)
    )


def build_account_turnover(
    postings: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    period: Period | None = None,
    open_ended_rates: bool = False,
    days_per_task: int | None = None,
) -> DataFrame:
    """Build the turnover mart rows for ``period``, or for all booking days. Accounts without postings get no rows.

    With ``period`` and ``days_per_task``, the accounts join leaves rows clustered for a date-partitioned write.
    """
    period_postings = (
        postings if period is None else postings.filter(period.holds("oper_date"))
    )
    if period and period.first == period.last:
        # For a single day, shuffle by account only so that the accounts join can reuse the partitioning.
        sums = _sum_amounts(
            _amounts_by_account(period_postings), MONEY, ["account_rk"]
        ).withColumn("on_date", lit(period.first))
    elif period and days_per_task:
        tasks_per_bucket = estimate_sort_tasks(
            LEGS_PER_POSTING
            * temporal.max_rows_per_date_bucket(
                period_postings, "oper_date", period, days_per_task
            )
        )
        account_timeline = build_account_timeline(accounts, ["currency_rk"], period)
        with_currency = shuffle_with_compact_amounts(
            compute_daily_sums(period_postings),
            lambda df: temporal.join_as_of_by_date_bucket(
                df,
                account_timeline,
                ["account_rk"],
                "on_date",
                period,
                days_per_task,
                tasks_per_bucket,
            ),
        )
        return _apply_rates(with_currency, rates, period, open_ended_rates)
    else:
        sums = compute_daily_sums(period_postings)
    return convert_sums_to_roubles(sums, accounts, rates, period, open_ended_rates)


def with_conflict_flag(
    sums: DataFrame, accounts: DataFrame, rates: DataFrame, period: Period | None = None
) -> DataFrame:
    """Add a ``clash`` flag that is true if the account or its exchange rate has overlapping versions that day."""

    def build_overlap_timeline(
        spans: DataFrame, key: str, output_column: str
    ) -> DataFrame:
        return temporal.build_timeline(
            temporal.with_max_previous_end(spans, [key]), [key]
        ).withColumnRenamed("earlier_end", output_column)

    account_timeline = build_overlap_timeline(
        account_spans(accounts, ["currency_rk"], period),
        "account_rk",
        "account_rival_until",
    )
    rate_timeline = build_overlap_timeline(
        rate_spans(rates, period).drop("reduced_cource"),
        "currency_rk",
        "rate_rival_until",
    )
    with_currency = temporal.join_as_of(
        sums, account_timeline, ["account_rk"], "on_date"
    )
    return temporal.lookup_time_series(
        with_currency, rate_timeline, ["currency_rk"], "on_date"
    ).selectExpr(
        *sums.columns,
        "coalesce(on_date <= greatest(account_rival_until, rate_rival_until), false) AS clash",
    )


def rank_top_accounts(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top accounts by rouble turnover per month and ledger account, with their share of the total."""
    group_keys = ["month_start", "ledger_account"]
    monthly_turnover = materialize(
        convert_sums_to_roubles(
            compute_daily_sums(postings),
            accounts,
            rates,
            account_columns=("ledger_account",),
        )
        .filter("ledger_account IS NOT NULL")
        .groupBy(
            month_start("on_date").alias("month_start"), "ledger_account", "account_rk"
        )
        .agg(
            total(col("debet_amount_rub") + col("credit_amount_rub")).alias(
                "turnover_rub"
            )
        )
    )
    top_accounts = top_n_per_key(
        monthly_turnover, group_keys, [desc("turnover_rub"), asc("account_rk")], top_n
    )
    group_totals = monthly_turnover.groupBy(*group_keys).agg(
        F.sum("turnover_rub").alias("group_rub")
    )
    return top_accounts.join(group_totals, group_keys).selectExpr(
        *group_keys,
        "place",
        "account_rk",
        "turnover_rub",
        "try_divide(double(turnover_rub), double(group_rub)) AS share",
    )
