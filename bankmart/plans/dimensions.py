"""Point-in-time lookups for accounts, exchange rates and the chart of accounts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by

from bankmart.functions.accounts import debit_sign, ledger_account_sql
from bankmart.functions.dates import coalesce_end_date
from bankmart.functions.money import shuffle_with_compact_amounts
from bankmart.operators import temporal
from bankmart.operators.joins import skew_lookup_join
from bankmart.operators.sizes import fits_broadcast, make_repartitioner
from bankmart.periods import Period
from bankmart.tables import ACCOUNTS

ACCOUNT_ATTRIBUTES = ("account_number", "char_type", "currency_rk", "currency_code")

# Chart of accounts join key as a string. It is not zero-padded, so account numbers with a leading zero never match.
LEDGER_ACCOUNT_EXPR = "CAST(ledger_account AS STRING) AS ledger_account"


def account_spans(
    accounts: DataFrame, columns: Sequence[str] = (), period: Period | None = None
) -> DataFrame:
    """Return account version spans that overlap ``period``. ``columns`` may include the derived ``ledger_account``."""
    derived_exprs = {
        "ledger_account": f"{ledger_account_sql('account_number')} AS ledger_account"
    }
    select_exprs = [derived_exprs.get(name, name) for name in columns]
    spans = temporal.to_spans(
        accounts,
        "data_actual_date",
        "data_actual_end_date",
        "account_rk",
        *select_exprs,
    )
    return temporal.filter_overlapping(spans, period)


def build_account_timeline(
    accounts: DataFrame, columns: Sequence[str], period: Period | None = None
) -> DataFrame:
    """Build non-overlapping account spans. If ``period`` is given, the result is valid only within it."""
    return temporal.build_timeline_for_period(
        account_spans(accounts, columns), ["account_rk"], period
    )


def with_account(
    facts: DataFrame,
    accounts: DataFrame,
    columns: Sequence[str],
    date_col: str,
    period: Period | None,
    how: str = "left",
) -> DataFrame:
    """Add account ``columns`` as of each row's ``date_col``, for facts with few rows per account and day."""
    if fits_broadcast(accounts) or period and period.first == period.last:
        return temporal.join_as_of(
            facts,
            build_account_timeline(accounts, columns, period),
            ["account_rk"],
            date_col,
            how,
        )
    # Co-partition both sides; otherwise Spark would reduce the facts to the timeline's partition count.
    repartition = make_repartitioner(facts, "account_rk", sorts=2)
    timeline = build_account_timeline(repartition(accounts), columns, period)
    return shuffle_with_compact_amounts(
        facts,
        lambda df: temporal.join_as_of(
            repartition(df), timeline, ["account_rk"], date_col, how
        ),
    )


def build_account_history(
    accounts: DataFrame, columns: Sequence[str], period: Period | None = None
) -> DataFrame:
    """Build the account timeline and merge adjacent spans with identical values in ``columns``.

    Intended for posting-level lookups: each posting is compared with every span of its account, and a
    source may resend an unchanged version of a high-volume account every day.
    """
    return temporal.merge_spans(
        build_account_timeline(accounts, columns, period), ["account_rk", *columns]
    )


def get_account_signs(accounts: DataFrame) -> DataFrame:
    """Return each account's ``sign`` from its latest version, regardless of that version's validity interval."""
    version_signs = accounts.select(
        "account_rk", "data_actual_date", debit_sign("char_type").alias("sign")
    )
    return version_signs.groupBy("account_rk").agg(
        max_by("sign", "data_actual_date").alias("sign")
    )


def rate_spans(
    rates: DataFrame, period: Period | None = None, open_ended_rates: bool = False
) -> DataFrame:
    """Return rate spans that overlap ``period``. Rows with a null end date are dropped unless ``open_ended_rates``."""
    end_expr = (
        coalesce_end_date("data_actual_end_date")
        if open_ended_rates
        else "data_actual_end_date"
    )
    return temporal.filter_overlapping(
        temporal.to_spans(
            rates, "data_actual_date", end_expr, "currency_rk", "reduced_cource"
        ),
        period,
    )


def with_rate(
    facts: DataFrame,
    rates: DataFrame,
    date_col: str,
    period: Period | None = None,
    open_ended_rates: bool = False,
) -> DataFrame:
    """Add the ``rate`` for each row's ``currency_rk`` as of ``date_col``. Missing rates are null, not forward-filled."""
    timeline = temporal.build_timeline_for_period(
        rate_spans(rates, open_ended_rates=open_ended_rates), ["currency_rk"], period
    )
    return temporal.lookup_time_series(
        facts,
        timeline.withColumnRenamed("reduced_cource", "rate"),
        ["currency_rk"],
        date_col,
    )


def get_latest_chart(chart: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` from each ledger account's latest version. Reports use it even if it has expired."""
    versions = chart.selectExpr(LEDGER_ACCOUNT_EXPR, "start_date", *columns)
    return temporal.latest_per_key(versions, ["ledger_account"], "start_date").drop(
        "start_date"
    )


def get_open_accounts(
    accounts: DataFrame,
    currencies: DataFrame,
    rates: DataFrame,
    chart: DataFrame,
    as_of_date: date,
) -> DataFrame:
    """Return accounts open on ``as_of_date`` with their currency, rate and ledger account, or null where none is valid."""
    currency_spans = temporal.to_spans(
        currencies,
        "data_actual_date",
        coalesce_end_date("data_actual_end_date"),
        "currency_rk",
        "code_iso_char",
    )
    chart_spans = temporal.to_spans(
        chart,
        "start_date",
        coalesce_end_date("end_date"),
        LEDGER_ACCOUNT_EXPR,
        "ledger_account_name",
    )
    open_accounts = temporal.snapshot_as_of(
        account_spans(accounts, [*ACCOUNT_ATTRIBUTES, "ledger_account"]),
        ["account_rk"],
        as_of_date,
    )
    lookups = [
        ("currency_rk", currency_spans),
        ("currency_rk", rate_spans(rates)),
        ("ledger_account", chart_spans),
    ]
    for join_key, spans in lookups:
        open_accounts = skew_lookup_join(
            open_accounts,
            temporal.snapshot_as_of(spans, [join_key], as_of_date),
            [join_key],
        )
    return open_accounts.select(
        "account_rk",
        "account_number",
        "char_type",
        "currency_code",
        "code_iso_char",
        "reduced_cource",
        "ledger_account",
        "ledger_account_name",
    )


def compact_account_history(accounts: DataFrame) -> DataFrame:
    """Compact account history into the fewest non-overlapping versions that preserve every account's daily values."""
    merged_spans = build_account_history(accounts, ACCOUNT_ATTRIBUTES)
    versions = merged_spans.withColumnsRenamed(
        {"first_date": "data_actual_date", "last_date": "data_actual_end_date"}
    )
    return versions.select(ACCOUNTS.columns)
