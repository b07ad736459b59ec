"""Form 101, the monthly trial balance per ledger account, and its checks and subtotals.

Every amount is in roubles. Here ``_rub`` means "from rouble accounts" and ``_val`` "from
foreign-currency accounts".
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exists,
    grouping,
    inline,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from bankmart.functions.accounts import debit_sign, is_rouble
from bankmart.functions.dates import build_date_filter
from bankmart.functions.money import (
    MONEY,
    SUBTOTAL,
    TOTAL,
    zero_if_null,
    apply_sign,
    total,
)
from bankmart.operators.merge import union_all
from bankmart.periods import Period
from bankmart.plans.dimensions import (
    LEDGER_ACCOUNT_EXPR,
    get_latest_chart,
    with_account,
)
from bankmart.tables import F101, F101_MEASURES

AMOUNT_COLUMNS = [field.name for field in F101.fields if field.type == MONEY]


def compute_ledger_totals(
    accounts: DataFrame,
    balances: DataFrame,
    turnover: DataFrame,
    periods: Sequence[Period],
) -> DataFrame:
    """Compute the twelve report amounts for each period and each ledger account with mart rows in that period.

    Also counts ``opening_accounts`` and ``closing_accounts`` and sums ``last_day_net_debit``. Opening
    balances use the account version as of the period's first day, closing balances as of its last day,
    and turnover as of its own date. Rows whose account is closed on that date are excluded.

    Each mart is read and joined to the accounts once. Rows are aggregated by day and ledger account
    before being assigned to the periods, which may overlap.
    """
    periods = sorted(set(periods))
    full_range = Period.spanning(
        day for period in periods for day in (period.first, period.last)
    )
    entries = _select_report_entries(balances, turnover, periods)
    daily_totals = (
        with_account(
            entries,
            accounts,
            ["ledger_account", "currency_code"],
            "day",
            full_range,
            "inner",
        )
        .groupBy(
            "block",
            "day",
            "ledger_account",
            is_rouble("currency_code").alias("is_rouble"),
        )
        .agg(
            count("*").alias("accounts"),
            *(F.sum(name).alias(name) for name in ("balance", "debit", "credit")),
        )
    )
    bounds_sql = ", ".join(
        f"DATE '{period.first}', DATE '{period.last}'" for period in periods
    )
    period_filter = """CASE block
        WHEN 'opening' THEN day = from_date WHEN 'closing' THEN day = to_date ELSE day BETWEEN from_date AND to_date
    END"""
    return (
        daily_totals.selectExpr(
            "*", f"stack({len(periods)}, {bounds_sql}) AS (from_date, to_date)"
        )
        .filter(period_filter)
        .groupBy(*F101.key)
        .agg(
            *_sums_by_currency_group("balance_in", "opening", "balance"),
            *_sums_by_currency_group("turn_deb", "turnover", "debit"),
            *_sums_by_currency_group("turn_cre", "turnover", "credit"),
            *_sums_by_currency_group("balance_out", "closing", "balance"),
            F.expr("sum(IF(block = 'opening', accounts, 0))").alias("opening_accounts"),
            F.expr("sum(IF(block = 'closing', accounts, 0))").alias("closing_accounts"),
            total(F.expr("IF(day = to_date, debit - credit, NULL)"), SUBTOTAL).alias(
                "last_day_net_debit"
            ),
        )
    )


def _select_report_entries(
    balances: DataFrame, turnover: DataFrame, periods: Sequence[Period]
) -> DataFrame:
    """Select the mart rows for the periods, each with its ``block`` and the as-of ``day`` for the account lookup."""
    is_opening_date = build_date_filter("on_date", (period.eve for period in periods))
    is_closing_date = build_date_filter("on_date", (period.last for period in periods))
    balance_entries = (
        balances.filter(is_opening_date | is_closing_date)
        .selectExpr(
            "*",
            "stack(2, 'opening', date_add(on_date, 1), 'closing', on_date) AS (block, day)",
        )
        .filter(
            when(col("block") == "opening", is_opening_date).otherwise(is_closing_date)
        )
        .selectExpr("account_rk", "block", "day", "balance_out_rub AS balance")
    )
    turnover_entries = turnover.filter(
        reduce(operator.or_, (period.holds("on_date") for period in periods))
    ).selectExpr(
        "account_rk",
        "'turnover' AS block",
        "on_date AS day",
        "debet_amount_rub AS debit",
        "credit_amount_rub AS credit",
    )
    return union_all([balance_entries, turnover_entries])


def _sums_by_currency_group(
    measure: str, block: str, amount_column: str
) -> list[Column]:
    """Sum a measure over rouble, foreign-currency and all accounts. With no rows, turnover is 0 and balances null."""
    split_exprs = {
        "rub": f"IF(is_rouble, {amount_column}, 0)",
        "val": f"IF(is_rouble, 0, {amount_column})",
        "total": amount_column,
    }
    default = "0" if block == "turnover" else "NULL"
    sums = {
        suffix: f"coalesce(sum({expr}) FILTER (WHERE block = '{block}'), {default})"
        for suffix, expr in split_exprs.items()
    }
    return [
        F.expr(f"CAST({expr} AS {MONEY.simpleString()}) AS {measure}_{suffix}")
        for suffix, expr in sums.items()
    ]


def _select_reported_accounts(totals: DataFrame, chart: DataFrame) -> DataFrame:
    chart_attributes = get_latest_chart(chart, ["chapter", "characteristic"])
    return totals.filter("opening_accounts > 0").join(
        chart_attributes, "ledger_account", "left"
    )


def build_trial_balance(totals: DataFrame, chart: DataFrame) -> DataFrame:
    """The report's rows: the ``ledger_totals`` of ledger accounts that have an opening balance."""
    return _select_reported_accounts(totals, chart).select(F101.columns)


def find_omitted_ledger_accounts(totals: DataFrame) -> DataFrame:
    """The ledger accounts that the report leaves out for want of an opening balance, and the amounts it loses."""
    return totals.filter("opening_accounts = 0").select(
        *F101.key,
        "turn_deb_total",
        "turn_cre_total",
        "closing_accounts",
        "balance_out_total",
    )


def _expected_closing() -> Column:
    net_debit = col("turn_deb_total") - col("turn_cre_total")
    return col("balance_in_total") + apply_sign(debit_sign("characteristic"), net_debit)


def check_balance_identity(totals: DataFrame, chart: DataFrame) -> DataFrame:
    """Reconcile opening balance plus turnover against closing balance, breaking out the last day's turnover.

    Booked balances lag turnover by one day, so that part of the difference is expected.
    """
    sign = debit_sign("characteristic")
    expected = _expected_closing()
    difference = expected - col("balance_out_total")
    last_day_net = apply_sign(sign, col("last_day_net_debit"))
    amounts = {
        "expected_out": expected,
        "difference": difference,
        "last_day_net": last_day_net,
        "unexplained": difference - last_day_net,
    }
    return _select_reported_accounts(totals, chart).select(
        *F101.key,
        "characteristic",
        *(amount.cast(TOTAL).alias(name) for name, amount in amounts.items()),
    )


def find_period_breaks(report: DataFrame) -> DataFrame:
    """Find ledger accounts whose opening balance differs from the previous period's closing balance.

    This happens when accounts close or move to another ledger account overnight. Missing amounts are treated as 0.
    """
    period_boundaries = report.select("from_date").intersect(
        report.selectExpr("date_add(to_date, 1)")
    )
    stack_expr = """stack(2, date_add(to_date, 1), balance_out_total, NULL, from_date, NULL, balance_in_total)
        AS (from_date, closed_with, opened_with)"""
    return (
        report.selectExpr("ledger_account", stack_expr)
        .join(period_boundaries, "from_date", "semi")
        .groupBy("from_date", "ledger_account")
        .agg(*(F.max(name).alias(name) for name in ("closed_with", "opened_with")))
        .withColumn(
            "difference",
            (zero_if_null("opened_with") - zero_if_null("closed_with")).cast(TOTAL),
        )
        .filter("difference <> 0")
    )


def roll_up_by_chart(report: DataFrame, chart: DataFrame) -> DataFrame:
    """Compute subtotals per period and side, from the grand total (depth 0) to first-order accounts (depth 3)."""
    base_keys = ["from_date", "to_date", "characteristic"]
    levels = ["chapter", "section_number", "ledger1_account"]
    with_hierarchy = report.join(
        get_latest_chart(chart, levels[1:]), "ledger_account", "left"
    )
    depth = len(levels) - sum(grouping(level).cast("int") for level in levels)
    total_columns = [f"{measure}_total" for measure in F101_MEASURES]
    return (
        with_hierarchy.groupingSets(
            [[*base_keys, *levels[:size]] for size in range(len(levels) + 1)],
            *base_keys,
            *levels,
        )
        .agg(
            depth.alias("depth"),
            count("*").alias("ledger_accounts"),
            *(F.sum(name).cast(TOTAL).alias(name) for name in total_columns),
        )
        .select("depth", *base_keys, *levels, "ledger_accounts", *total_columns)
    )


def find_corrections(report: DataFrame, corrected: DataFrame) -> DataFrame:
    """Return each amount in the corrected copy that differs from the report, flagging those in new rows."""

    def unpivot_amounts(df: DataFrame, value_column: str) -> DataFrame:
        return df.unpivot(list(F101.key), AMOUNT_COLUMNS, "column_name", value_column)

    reported = unpivot_amounts(report, "reported").withColumn("was_reported", lit(True))
    return (
        unpivot_amounts(corrected, "corrected")
        .join(reported, [*F101.key, "column_name"], "left")
        .filter("corrected IS DISTINCT FROM reported")
        .selectExpr(
            *F101.key,
            "column_name",
            "reported",
            "corrected",
            "was_reported IS NULL AS is_new_row",
        )
    )


def find_changed_amounts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two report snapshots, returning changed amounts and all amounts of added or removed rows."""

    def unpivot_amounts(report: DataFrame, side: str) -> DataFrame:
        return report.unpivot(
            list(F101.key), AMOUNT_COLUMNS, "measure", f"{side}_amount"
        ).withColumn(side, lit(True))

    change_expr = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change"
    return (
        unpivot_amounts(old, "old")
        .join(unpivot_amounts(new, "new"), [*F101.key, "measure"], "full")
        .selectExpr(*F101.key, "measure", change_expr, "old_amount", "new_amount")
        .filter("change <> 'changed' OR old_amount IS DISTINCT FROM new_amount")
    )


def find_filing_violations(report: DataFrame, chart: DataFrame) -> DataFrame:
    """Return one row per stored report row and failed rule. Only the last two rules populate ``difference``.

    - incomplete: an amount is null, or the side is unknown;
    - split: a total does not equal the sum of its rouble and foreign-currency parts;
    - chart: the chapter or side does not match the chart of accounts;
    - identity: opening balance plus turnover does not equal closing balance;
    - continuity: the opening balance differs from the closing balance of the period ending the day before.
    """
    chart_attributes = get_latest_chart(chart, ["chapter", "characteristic"]).toDF(
        "ledger_account", "chart_chapter", "chart_side"
    )
    previous_closings = (
        report.groupBy("ledger_account", "to_date")
        .agg(max_by("balance_out_total", "from_date").alias("closed_with"))
        .selectExpr("ledger_account", "to_date + 1 AS from_date", "closed_with")
    )
    failure_conditions = {
        "incomplete": exists(array(*AMOUNT_COLUMNS), isnull)
        | debit_sign("characteristic").isNull(),
        "split": F.expr(
            " OR ".join(
                f"{name}_total <> {name}_rub + {name}_val" for name in F101_MEASURES
            )
        ),
        "chart": F.expr(
            "chapter IS DISTINCT FROM chart_chapter OR characteristic IS DISTINCT FROM chart_side"
        ),
    }
    differences = {
        "identity": _expected_closing() - col("balance_out_total"),
        "continuity": col("balance_in_total") - col("closed_with"),
    }
    failure_conditions |= {
        rule: difference != 0 for rule, difference in differences.items()
    }
    rule_results = (
        struct(
            lit(rule).alias("rule"),
            lit(differences.get(rule)).cast(TOTAL).alias("difference"),
            condition.alias("fails"),
        )
        for rule, condition in failure_conditions.items()
    )
    joined = report.join(chart_attributes, "ledger_account", "left").join(
        previous_closings, ["ledger_account", "from_date"], "left"
    )
    return (
        joined.select(*F101.key, inline(array(*rule_results)))
        .filter("fails")
        .drop("fails")
    )


def with_conflict_flag(report: DataFrame, chart: DataFrame) -> DataFrame:
    """Add a ``clash`` flag, true if the ledger account has multiple chart rows, regardless of their dates."""
    version_counts = chart.groupBy(F.expr(LEDGER_ACCOUNT_EXPR)).agg(
        count("*").alias("versions")
    )
    return report.join(version_counts, "ledger_account", "left").selectExpr(
        *report.columns, "coalesce(versions > 1, false) AS clash"
    )
