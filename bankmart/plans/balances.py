"""Daily balances rolled forward from an opening date, and reports derived from them.

The rule for an account that is open on day D is::

    balance(D) = (balance(D - 1), or 0 if missing or null) + sign(D) * flow(D)

where the sign is +1 for assets, -1 for liabilities and null otherwise. By default the flow is the
debit minus the credit of day D - 1, and applies only if the account had a balance row that day: booked
balances lag turnover by one day. With ``same_day`` it is the turnover of day D itself. The rouble
balance follows the same rule on rouble turnover and is never revalued.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    isnotnull,
    last_day,
    lead,
    least,
    struct,
    when,
)

from bankmart.functions.accounts import debit_sign, is_rouble
from bankmart.functions.dates import day_count, explode_date_range, coalesce_end_date
from bankmart.functions.money import (
    MONEY,
    SUBTOTAL,
    TOTAL,
    shuffle_with_compact_amounts,
    zero_if_null,
    to_roubles,
)
from bankmart.operators import temporal
from bankmart.operators.merge import union_all
from bankmart.operators.sizes import make_repartitioner
from bankmart.periods import Period
from bankmart.plans.dimensions import account_spans, build_account_timeline, with_rate


def build_opening_balances(
    snapshots: DataFrame,
    rates: DataFrame,
    snapshot_date: date,
    open_ended_rates: bool = False,
) -> DataFrame:
    """Build balance rows from the source snapshot of ``snapshot_date``, converted at the rate of each row's currency."""
    period = Period.of_day(snapshot_date)
    with_rates = with_rate(
        snapshots.filter(period.holds("on_date")),
        rates,
        "on_date",
        period,
        open_ended_rates,
    )
    return with_rates.select(
        "on_date",
        "account_rk",
        "balance_out",
        to_roubles("balance_out").alias("balance_out_rub"),
    )


def build_balance_spans(
    accounts: DataFrame,
    opening_balances: DataFrame,
    turnover: DataFrame,
    period: Period,
    same_day: bool = False,
    account_columns: Sequence[str] = (),
) -> DataFrame:
    """Compute the balances for ``period`` as spans over which the balance is constant.

    ``opening_balances`` must contain the balance rows for the day before the period. The recurrence is solved
    in one shuffle, with running sums over only the days on which an account has an event. The far more
    numerous inactive days are skipped; ``expand_daily_balances`` fills them in.
    """
    events = _build_balance_events(
        accounts,
        opening_balances,
        turnover,
        period,
        0 if same_day else 1,
        account_columns,
    )
    events = shuffle_with_compact_amounts(
        events, make_repartitioner(events, "account_rk", sorts=3)
    )
    # The previous day's flow applies only if that day had a balance row, so skip it on the day an account reopens.
    flow_condition = (
        "true"
        if same_day
        else f"first_date = DATE '{period.eve}' OR first_date > reopened_on"
    )

    def balance_sql(flow_col: str) -> str:
        signed_flow = f"IF({flow_condition}, CASE sign WHEN 1 THEN {flow_col} WHEN -1 THEN -{flow_col} END, NULL)"
        running_total = f"sum({signed_flow}) OVER ({temporal.span_window_sql(['account_rk', 'run'])})"
        return f"CAST(IF(sign = 0, NULL, coalesce({running_total}, 0)) AS {MONEY.simpleString()})"

    spans = _assign_runs(events, account_columns).selectExpr(
        "account_rk",
        "first_date",
        "least(open_until, next_event - 1) AS last_date",
        f"{balance_sql('flow')} AS balance_out",
        f"{balance_sql('flow_rub')} AS balance_out_rub",
        *account_columns,
    )
    return spans.filter(f"first_date BETWEEN DATE '{period.first}' AND last_date")


def _build_balance_events(
    accounts: DataFrame,
    opening_balances: DataFrame,
    turnover: DataFrame,
    period: Period,
    lag_days: int,
    columns: Sequence[str],
) -> DataFrame:
    """Union all events that can change a balance, with ``first_date`` as the effective date.

    An account version sets ``open_until`` and ``sign``; turnover sets ``flow``. An opening balance acts as both:
    a version for the day before the period with the whole balance as its flow. Sign 0 marks an unknown
    account type, since null means "no new version".
    """
    version_events = temporal.clip_spans(
        build_account_timeline(accounts, ["char_type", *columns], period), period
    ).select(
        "account_rk",
        "first_date",
        col("last_date").alias("open_until"),
        zero_if_null(debit_sign("char_type")).alias("sign"),
        *columns,
    )
    opening_events = opening_balances.filter(col("on_date") == period.eve).selectExpr(
        "account_rk",
        "on_date AS first_date",
        "on_date AS open_until",
        "1 AS sign",
        "balance_out AS flow",
        "balance_out_rub AS flow_rub",
    )
    turnover_events = turnover.filter(
        period.shifted(-lag_days).holds("on_date")
    ).selectExpr(
        "account_rk",
        f"date_add(on_date, {lag_days}) AS first_date",
        "debet_amount - credit_amount AS flow",
        "debet_amount_rub - credit_amount_rub AS flow_rub",
    )
    return union_all([version_events, opening_events, turnover_events])


def _assign_runs(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Forward-fill version values, keep events on days the account is open, and assign each to a ``run``.

    Flows accumulate within a run. A new run starts after a day with no balance row or with a null balance.
    """
    # Within a day, version events sort before turnover events.
    window_spec = temporal.span_window_sql(["account_rk"], "open_until DESC NULLS LAST")
    cumulative_window = f"({window_spec} {temporal.CUMULATIVE_FRAME})"
    preceding_window = f"({window_spec} {temporal.PRECEDING_ROWS_FRAME})"
    return (
        events.selectExpr(
            "account_rk",
            "first_date",
            "flow",
            "flow_rub",
            f"datediff(first_date, max(open_until) OVER {preceding_window}) <= 1 AS continues",
            "open_until IS NOT NULL AS is_version",
            f"lead(first_date) OVER ({window_spec}) AS next_event",
            *(
                f"last({name}, true) OVER {cumulative_window} AS {name}"
                for name in ("open_until", "sign", *columns)
            ),
        )
        .filter("first_date <= open_until")
        .selectExpr("*", "is_version AND continues IS NOT TRUE AS reopens")
        .selectExpr(
            "*",
            f"max(IF(reopens, first_date, NULL)) OVER {cumulative_window} AS reopened_on",
            f"max(IF(reopens OR sign = 0, first_date, NULL)) OVER {cumulative_window} AS run",
        )
    )


def expand_daily_balances(spans: DataFrame) -> DataFrame:
    """Explode the output of ``build_balance_spans`` to one row per account and day, as stored in the mart."""
    return spans.select(
        explode_date_range("first_date", "last_date").alias("on_date"), "*"
    ).drop("first_date", "last_date")


def max_daily_balance_rows(accounts: DataFrame, period: Period) -> int:
    """Return an upper bound on the daily balance row count for ``period``: one row per day of each account version."""
    versions = temporal.clip_spans(account_spans(accounts), period)
    return versions.agg(F.sum(day_count("first_date", "last_date"))).first()[0] or 0


def find_changed_balances(
    old_balances: DataFrame, new_balances: DataFrame
) -> DataFrame:
    """Return the dates and accounts whose balance differs between two mart states, using null-safe comparison."""
    repartition = make_repartitioner(new_balances, "on_date", "account_rk", sorts=2)

    def prepare_join_side(balances: DataFrame, prefix: str) -> DataFrame:
        return repartition(balances).selectExpr(
            "on_date",
            "account_rk",
            f"balance_out AS {prefix}_balance",
            f"balance_out_rub AS {prefix}_balance_rub",
        )

    return (
        prepare_join_side(old_balances, "old")
        .join(prepare_join_side(new_balances, "new"), ["on_date", "account_rk"], "full")
        .filter(
            "old_balance IS DISTINCT FROM new_balance OR old_balance_rub IS DISTINCT FROM new_balance_rub"
        )
        .select(
            "on_date",
            "account_rk",
            "old_balance",
            "new_balance",
            "old_balance_rub",
            "new_balance_rub",
        )
    )


def compute_monthly_statistics(spans: DataFrame) -> DataFrame:
    """Compute each account's average, minimum and maximum daily rouble balance per month, over its open days."""
    month_starts = expr(
        "explode(sequence(trunc(first_date, 'month'), last_date, INTERVAL 1 MONTH))"
    )
    overlap_days = day_count(
        greatest("first_date", "month_start"),
        least("last_date", last_day("month_start")),
    )
    non_null_days = "sum(IF(balance_out_rub IS NULL, 0, days))"
    return (
        spans.withColumn("month_start", month_starts)
        .withColumn("days", overlap_days)
        .groupBy("month_start", "account_rk")
        .agg(
            F.sum("days").cast("int").alias("open_days"),
            expr(non_null_days).cast("int").alias("valued_days"),
            expr(
                f"try_divide(double(sum(balance_out_rub * days)), {non_null_days})"
            ).alias("average_rub"),
            F.min("balance_out_rub").alias("min_rub"),
            F.max("balance_out_rub").alias("max_rub"),
        )
    )


def find_negative_balance_periods(spans: DataFrame) -> DataFrame:
    """Return periods of consecutive negative-balance days, each with its minimum balance and the date it first occurs."""
    min_balance = F.min(struct("balance_out", "first_date")).alias("lowest")
    return temporal.merge_spans(
        spans.filter("balance_out < 0"), ["account_rk"], min_balance
    ).select(
        "account_rk",
        "first_date",
        "last_date",
        day_count("first_date", "last_date").alias("days"),
        col("lowest.balance_out").alias("lowest_balance"),
        col("lowest.first_date").alias("lowest_date"),
    )


def dropped_balances(
    spans: DataFrame, opening_balances: DataFrame, period: Period
) -> DataFrame:
    """Return non-zero balances that are lost because they are not carried forward to the next day of ``period``.

    ``reason`` gives the account's state on that next day: 'not_open' or 'unknown_type'.
    """
    opening_spans = opening_balances.filter(col("on_date") == period.eve).selectExpr(
        "*", "on_date AS first_date", "on_date AS last_date"
    )
    all_spans = union_all([opening_spans, spans])
    account_window = Window.partitionBy("account_rk").orderBy("first_date")
    reason_expr = """CASE
        WHEN next.first_date IS DISTINCT FROM last_date + 1 THEN 'not_open'
        WHEN next.balance_out IS NULL THEN 'unknown_type'
    END AS reason"""
    return (
        all_spans.transform(make_repartitioner(all_spans, "account_rk", sorts=2))
        .withColumn(
            "next", lead(struct("first_date", "balance_out")).over(account_window)
        )
        .selectExpr(
            "last_date AS on_date",
            "account_rk",
            "balance_out",
            "balance_out_rub",
            reason_expr,
        )
        .filter(col("on_date") < period.last)
        .filter("reason IS NOT NULL AND (balance_out <> 0 OR balance_out_rub <> 0)")
    )


def revalue_balances(spans: DataFrame, rates: DataFrame) -> DataFrame:
    """Revalue foreign currency balances at forward-filled rates and compare them with their booked rouble value.

    ``spans`` must have been built with the account columns ``currency_rk`` and ``currency_code``.
    """
    next_rate_date = (
        "lead(rate_date) OVER (PARTITION BY currency_rk ORDER BY rate_date)"
    )
    quotes = rates.filter("reduced_cource IS NOT NULL").selectExpr(
        "currency_rk", "data_actual_date AS rate_date", "reduced_cource AS rate"
    )
    rate_timeline = temporal.to_spans(
        quotes, "rate_date", coalesce_end_date(f"{next_rate_date} - 1"), *quotes.columns
    )
    fx_balances = expand_daily_balances(spans.filter(~is_rouble("currency_code")))
    revalued_rub = when(isnotnull("rate"), to_roubles("balance_out", SUBTOTAL))
    return temporal.lookup_time_series(
        fx_balances, rate_timeline, ["currency_rk"], "on_date"
    ).select(
        "on_date",
        "account_rk",
        "currency_rk",
        "balance_out",
        "rate_date",
        revalued_rub.cast(TOTAL).alias("revalued_rub"),
        (revalued_rub - col("balance_out_rub")).cast(TOTAL).alias("revaluation"),
    )
