"""Loan book analytics: size over time, change history, payment holidays and connected borrowers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc_nulls_last,
    explode,
    expr,
    lag,
    lit,
    struct,
    when,
)

from bankmart.functions.dates import day_count, coalesce_end_date
from bankmart.functions.money import TOTAL, total
from bankmart.operators import temporal
from bankmart.operators.graphs import connected_components
from bankmart.operators.joins import skew_lookup_join
from bankmart.operators.ordering import ascending, top_n_per_key
from bankmart.operators.sizes import materialize_for_size_estimate
from bankmart.plans.loan_mart import (
    DEAL_VERSION_KEY,
    VERSION_COLUMN,
    deduplicate_deal_versions,
)
from bankmart.sources.scratch import materialize
from bankmart.tables import DEALS

DEAL_ATTRIBUTES = [
    name
    for name in DEALS.columns
    if name not in (*DEAL_VERSION_KEY, "effective_to_date")
]

# Predicates that flag invalid holiday dates. A comparison with a null date is not a violation.
HOLIDAY_DATE_RULES = {
    "no_start": "loan_holiday_start_date IS NULL",
    "finish_before_start": "loan_holiday_finish_date < loan_holiday_start_date",
    "fact_before_start": "loan_holiday_fact_finish_date < loan_holiday_start_date",
    "finish_after_limit": "loan_holiday_finish_date > loan_holiday_last_possible_date",
    "fact_after_limit": "loan_holiday_fact_finish_date > loan_holiday_last_possible_date",
}


def _holiday_spans(holidays: DataFrame) -> DataFrame:
    """Return payment holiday intervals, ending on the actual finish date or, if that is null, the planned one."""
    end_date = "coalesce(loan_holiday_fact_finish_date, loan_holiday_finish_date)"
    return temporal.to_spans(
        holidays.filter("deal_rk IS NOT NULL"),
        "loan_holiday_start_date",
        end_date,
        "deal_rk",
    )


def build_change_history(deals: DataFrame) -> DataFrame:
    """Return deal versions that differ from the previous version, with the names of the changed columns."""
    previous = lag(struct(VERSION_COLUMN, *DEAL_ATTRIBUTES)).over(
        Window.partitionBy("deal_rk").orderBy(VERSION_COLUMN)
    )
    changed_columns_sql = ", ".join(
        f"IF({name} <=> previous.{name}, NULL, '{name}')" for name in DEAL_ATTRIBUTES
    )
    return (
        deduplicate_deal_versions(deals)
        .withColumn("previous", previous)
        .select(
            *DEAL_VERSION_KEY,
            col(f"previous.{VERSION_COLUMN}").alias("previous_from_date"),
            expr(f"concat_ws(',', {changed_columns_sql})").alias("changed_columns"),
            (col("deal_sum") - col("previous.deal_sum"))
            .cast(TOTAL)
            .alias("sum_change"),
        )
        .filter("previous_from_date IS NOT NULL AND changed_columns <> ''")
    )


def summarize_loan_book(
    deals: DataFrame, holidays: DataFrame, as_of_dates: Sequence[date]
) -> DataFrame:
    """Aggregate deal counts and amounts by as-of date, department and type, both overall and on payment holiday."""

    def explode_to_dates(spans: DataFrame) -> DataFrame:
        return spans.withColumn(
            "on_date", explode(lit(sorted(set(as_of_dates))))
        ).filter(temporal.covers("on_date"))

    group_keys = ["department_rk", "deal_type_cd"]
    end_date = coalesce_end_date("effective_to_date")
    spans = temporal.to_spans(
        deduplicate_deal_versions(deals),
        VERSION_COLUMN,
        end_date,
        "deal_rk",
        "deal_sum",
        *group_keys,
    )
    holiday_flags = (
        explode_to_dates(_holiday_spans(holidays))
        .select("deal_rk", "on_date", lit(True).alias("paused"))
        .distinct()
    )
    return (
        explode_to_dates(temporal.build_timeline(spans, ["deal_rk"]))
        .join(holiday_flags, ["deal_rk", "on_date"], "left")
        .groupBy("on_date", *group_keys)
        .agg(
            count("*").alias("deals"),
            total("deal_sum").alias("deal_sum"),
            count("paused").alias("holiday_deals"),
            total(when(col("paused"), col("deal_sum"))).alias("holiday_sum"),
        )
    )


def merge_holiday_periods(holidays: DataFrame) -> DataFrame:
    """Merge each deal's overlapping and adjacent holidays into continuous intervals, with a running total of days."""
    spans_by_start = (
        _holiday_spans(holidays)
        .groupBy("deal_rk", "first_date")
        .agg(
            F.max("last_date").alias("last_date"),
            count_distinct("last_date").alias("holidays"),
        )
    )
    duration_days = day_count("first_date", "last_date")
    return temporal.merge_spans(
        spans_by_start, ["deal_rk"], F.sum("holidays").alias("holidays")
    ).select(
        "deal_rk",
        "first_date",
        "last_date",
        duration_days.alias("days"),
        "holidays",
        F.sum(duration_days)
        .over(Window.partitionBy("deal_rk").orderBy("first_date"))
        .alias("days_so_far"),
    )


def count_holiday_date_violations(holidays: DataFrame) -> DataFrame:
    """Count the rows per deal version that violate each rule in ``HOLIDAY_DATE_RULES``."""
    violations_sql = ", ".join(
        f"IF({condition}, '{rule}', NULL)"
        for rule, condition in HOLIDAY_DATE_RULES.items()
    )
    return (
        holidays.selectExpr(
            *DEAL_VERSION_KEY, f"explode(array({violations_sql})) AS rule"
        )
        .filter("rule IS NOT NULL")
        .groupBy(*DEAL_VERSION_KEY, "rule")
        .agg(count("*").alias("row_count"))
    )


def find_borrower_groups(deals: DataFrame) -> DataFrame:
    """Group clients connected by shared agreements, and sum each group's debt using the latest deal versions.

    Each client is linked to the agreement's lowest client id, which connects them without generating all pairs.
    """
    agreement_clients = deals.select("agreement_rk", "client_rk").dropna().distinct()
    agreement_roots = agreement_clients.groupBy("agreement_rk").agg(
        F.min("client_rk").alias("target"), count("*").alias("signers")
    )
    edges = skew_lookup_join(
        agreement_clients,
        agreement_roots.filter("signers > 1"),
        ["agreement_rk"],
        "inner",
    )
    components = connected_components(
        edges.withColumnRenamed("client_rk", "source")
    ).toDF("client_rk", "component")

    latest_first = [
        desc_nulls_last(VERSION_COLUMN),
        *ascending([*DEAL_ATTRIBUTES, "effective_to_date"]),
    ]
    latest_deals = top_n_per_key(
        deals.filter("deal_rk IS NOT NULL"), ["deal_rk"], latest_first, places=1
    )
    clients = materialize(
        latest_deals.select("client_rk", "deal_sum")
        .union(deals.selectExpr("client_rk", "NULL"))
        .filter("client_rk IS NOT NULL")
        .groupBy("client_rk")
        .agg(F.sum("deal_sum").alias("client_sum"))
        .join(components, "client_rk", "left")
        .selectExpr(
            "client_rk", "coalesce(component, client_rk) AS group_rk", "client_sum"
        )
    )
    group_totals = clients.groupBy("group_rk").agg(
        count("*").alias("group_clients"), total("client_sum").alias("group_sum")
    )
    return skew_lookup_join(
        clients.drop("client_sum"),
        materialize_for_size_estimate(group_totals),
        ["group_rk"],
    )
