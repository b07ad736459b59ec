"""Graph analytics on postings, where each posting is an edge from the debit account to the credit account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, expr, least

from bankmart.operators import graphs
from bankmart.operators.joins import skew_lookup_join
from bankmart.operators.sizes import materialize_for_size_estimate
from bankmart.plans.postings import with_rouble_values
from bankmart.sources.scratch import materialize


def _to_payment_edges(postings: DataFrame, *extra_columns: str) -> DataFrame:
    return postings.selectExpr(
        "debet_account_rk AS source", "credit_account_rk AS target", *extra_columns
    )


def find_same_day_cycles(postings: DataFrame) -> DataFrame:
    """Find same-day payment cycles of three accounts, each rotated to start at the lowest account id."""
    rotations = [array(*names) for names in ("abc", "bca", "cab")]
    cycles = graphs.find_directed_triangles(
        _to_payment_edges(postings, "oper_date"), ["oper_date"]
    )
    return cycles.withColumn("ring", least(*rotations)).selectExpr(
        "oper_date",
        "ring[0] AS first_rk",
        "ring[1] AS second_rk",
        "ring[2] AS third_rk",
        "weight AS postings",
    )


def find_payment_clusters(postings: DataFrame) -> DataFrame:
    """Find connected components over account pairs that pay each other on at least two days in each direction."""

    def build_multi_day_condition(direction_filter: str) -> str:
        return f"min(oper_date) FILTER (WHERE {direction_filter}) < max(oper_date) FILTER (WHERE {direction_filter})"

    edges = (
        _to_payment_edges(postings, "oper_date")
        .selectExpr(
            "*",
            "least(source, target) AS low",
            "greatest(source, target) AS high",
            "source < target AS up",
        )
        .groupBy("low", "high")
        .agg(
            expr(
                f"{build_multi_day_condition('up')} AND {build_multi_day_condition('NOT up')}"
            ).alias("is_regular")
        )
        .filter("is_regular")
        .selectExpr("low AS source", "high AS target")
    )
    components = graphs.connected_components(edges).toDF("account_rk", "cluster_rk")
    cluster_sizes = components.groupBy("cluster_rk").agg(
        count("*").alias("cluster_size")
    )
    return skew_lookup_join(
        components, materialize_for_size_estimate(cluster_sizes), ["cluster_rk"]
    )


def compute_account_page_rank(
    postings: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each account's PageRank, weighting edges by the number of postings between the two accounts."""
    return graphs.page_rank(
        _to_payment_edges(postings), iterations, damping
    ).withColumnRenamed("node", "account_rk")


def trace_funds(
    postings: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    min_origin_rub: int = 100_000_000,
    min_onward_rub: int = 20_000,
) -> DataFrame:
    """Find the earliest date on which funds from a large posting could have reached each account.

    Paths start at postings of at least ``min_origin_rub`` and follow those of at least ``min_onward_rub`` in date order.
    """
    converted = with_rouble_values(
        postings.filter("credit_amount IS NOT NULL"), accounts, rates, ["credit"]
    )
    edges = materialize(
        _to_payment_edges(
            converted.filter(col("credit_rub") >= min(min_origin_rub, min_onward_rub)),
            "oper_date AS time",
            f"credit_rub >= {min_origin_rub} AS is_origin",
        )
    )
    origins = edges.filter("is_origin").selectExpr(
        "target AS node", "time", "is_origin"
    )
    return (
        graphs.compute_earliest_arrivals(edges, origins)
        .join(origins.drop("time").distinct(), "node", "left")
        .selectExpr(
            "node AS account_rk",
            "time AS reached_on",
            "is_origin IS NOT NULL AS is_origin",
        )
    )
