"""Data quality checks for ledger issues that would otherwise propagate silently into the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_sub,
    expr,
    isnull,
    lag,
    least,
    lit,
    when,
)

from bankmart.functions.accounts import is_rouble
from bankmart.functions.dates import day_count
from bankmart.functions.money import SUBTOTAL, TOTAL, zero_if_null, apply_sign, total
from bankmart.operators import temporal
from bankmart.operators.merge import union_all
from bankmart.periods import ONE_DAY, Period
from bankmart.plans.dimensions import (
    get_account_signs,
    account_spans,
    build_account_timeline,
    rate_spans,
)
from bankmart.plans.postings import explode_legs, with_rouble_values
from bankmart.plans.turnover import compute_daily_sums


def find_interval_issues(
    versions: DataFrame, entity_col: str, start_col: str, end_col: str
) -> DataFrame:
    """Return versions that are open-ended, end before they start, overlap earlier versions or follow a gap."""
    preceding_window = (
        Window.partitionBy("entity_id")
        .orderBy("start_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    issue_expr = """CASE
        WHEN end_date IS NULL THEN 'open_end'
        WHEN end_date < start_date THEN 'inverted'
        WHEN start_date <= earlier_end THEN 'overlap'
        WHEN datediff(start_date, earlier_end) > 1 THEN 'gap'
    END AS issue"""
    days_expr = """CASE issue
        WHEN 'overlap' THEN datediff(least(end_date, earlier_end), start_date) + 1
        WHEN 'gap' THEN datediff(start_date, earlier_end) - 1
    END AS days"""
    return (
        versions.selectExpr(
            f"{entity_col} AS entity_id",
            f"{start_col} AS start_date",
            f"{end_col} AS end_date",
        )
        .withColumn(
            "earlier_end",
            expr("max(IF(start_date <= end_date, end_date, NULL))").over(
                preceding_window
            ),
        )
        .selectExpr("*", issue_expr)
        .filter("issue IS NOT NULL")
        .selectExpr("entity_id", "start_date", "end_date", "issue", days_expr)
    )


def find_overlaps(spans: DataFrame, entity_col: str, period: Period) -> DataFrame:
    """Return the intervals within ``period`` where an entity's versions overlap, one row per later version."""
    overlapping_spans = temporal.with_max_previous_end(spans, [entity_col]).filter(
        "first_date <= earlier_end"
    )
    overlaps = overlapping_spans.selectExpr(
        f"{entity_col} AS entity_id",
        "first_date",
        "least(last_date, earlier_end) AS last_date",
    )
    return temporal.clip_spans(overlaps, period)


def find_default_rate_turnover(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame
) -> DataFrame:
    """Sum turnover that defaults to rate 1 because of a missing account version or rate, by date, reason and currency."""
    account_timeline = build_account_timeline(
        accounts, ["currency_rk", "currency_code"]
    )
    daily_sums = temporal.join_as_of(
        compute_daily_sums(postings, SUBTOTAL),
        account_timeline,
        ["account_rk"],
        "on_date",
    )
    non_rouble_sums = daily_sums.filter(
        isnull("currency_rk") | ~is_rouble("currency_code")
    )
    rate_timeline = temporal.build_timeline(
        rate_spans(rates), ["currency_rk"]
    ).withColumn("has_rate_row", lit(True))
    reason_expr = """CASE
        WHEN currency_rk IS NULL THEN 'no_account'
        WHEN has_rate_row IS NULL THEN 'no_rate'
        WHEN reduced_cource IS NULL THEN 'null_rate'
    END AS reason"""
    return (
        temporal.lookup_time_series(
            non_rouble_sums, rate_timeline, ["currency_rk"], "on_date"
        )
        .selectExpr("*", reason_expr)
        .filter("reason IS NOT NULL")
        .groupBy("on_date", "reason", "currency_rk")
        .agg(
            count("*").alias("accounts"),
            *(total(name).alias(name) for name in ("credit_amount", "debet_amount")),
        )
    )


def check_double_entry(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame, tolerance_rub: int = 1
) -> DataFrame:
    """Count incomplete and unbalanced postings per day, and compare total debits with total credits in roubles."""
    return (
        with_rouble_values(postings, accounts, rates, ["debet", "credit"])
        .groupBy("oper_date")
        .agg(
            count("*").alias("postings"),
            expr("count_if(debet_amount IS NULL OR credit_amount IS NULL)").alias(
                "incomplete"
            ),
            count_if(F.abs(col("debet_rub") - col("credit_rub")) > tolerance_rub).alias(
                "unbalanced"
            ),
            total("debet_rub").alias("debet_rub"),
            total("credit_rub").alias("credit_rub"),
            (total("debet_rub", SUBTOTAL) - total("credit_rub", SUBTOTAL))
            .cast(TOTAL)
            .alias("difference"),
        )
    )


def reconcile_snapshots(
    snapshots: DataFrame, postings: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Reconcile the balance change between an account's consecutive snapshots against the postings between them."""
    account_window = Window.partitionBy("account_rk").orderBy("on_date")
    daily_flows = compute_daily_sums(postings, SUBTOTAL).selectExpr(
        "account_rk", "on_date", "debet_amount - credit_amount AS flow"
    )
    snapshot_balances = snapshots.selectExpr(
        "account_rk", "on_date", "balance_out", "true AS is_snapshot"
    )
    snapshot_deltas = (
        union_all([snapshot_balances, daily_flows])
        .withColumn(
            "flow_so_far",
            zero_if_null(F.sum("flow").over(account_window)).cast(SUBTOTAL),
        )
        .filter("is_snapshot")
        .select(
            "on_date",
            "account_rk",
            lag("on_date").over(account_window).alias("previous_date"),
            (col("flow_so_far") - lag("flow_so_far").over(account_window)).alias(
                "net_debit"
            ),
            (col("balance_out") - lag("balance_out").over(account_window)).alias(
                "change"
            ),
        )
        .filter("previous_date IS NOT NULL")
    )
    difference = col("change") - apply_sign(col("sign"), col("net_debit"))
    return snapshot_deltas.join(
        get_account_signs(accounts), "account_rk", "left"
    ).select(
        "on_date",
        "account_rk",
        "previous_date",
        col("net_debit").cast(TOTAL),
        difference.cast(TOTAL).alias("difference"),
        when(difference.isNull(), "unknown")
        .when(difference == 0, "match")
        .otherwise("break")
        .alias("status"),
    )


def find_dormant_periods(
    accounts: DataFrame, postings: DataFrame, period: Period, min_days: int = 30
) -> DataFrame:
    """Return intervals of at least ``min_days`` within ``period`` in which an account was open but had no postings.

    Dormancy can start only the day after a posting or on the first open day, so only those dates are examined.
    """
    open_spans = temporal.clip_spans(
        temporal.merge_spans(account_spans(accounts, period=period), ["account_rk"]),
        period,
    )
    open_events = open_spans.selectExpr(
        "account_rk", "date_sub(first_date, 1) AS day", "last_date AS open_until"
    )
    relevant_postings = postings.filter(
        Period(period.first, period.last + ONE_DAY).holds("oper_date")
    )
    activity_events = (
        explode_legs(relevant_postings)
        .selectExpr("account_rk", "oper_date AS day", "oper_date AS active_on")
        .distinct()
    )
    window_spec = "PARTITION BY account_rk ORDER BY day, open_until NULLS FIRST"
    return (
        union_all([open_events, activity_events])
        .selectExpr(
            "account_rk",
            "date_add(day, 1) AS first_date",
            f"max(open_until) OVER ({window_spec}) AS closes_on",
            f"lead(active_on) IGNORE NULLS OVER ({window_spec}) AS wakes_on",
        )
        .filter("closes_on IS NOT NULL")
        .withColumn("last_date", least("closes_on", date_sub("wakes_on", 1)))
        .select(
            "account_rk",
            "first_date",
            "last_date",
            day_count("first_date", "last_date").alias("days"),
            col("wakes_on").eqNullSafe(date_add("last_date", 1)).alias("woke_up"),
        )
        .filter(col("days") >= min_days)
    )
