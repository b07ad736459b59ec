"""Test scalability: balanced partitions under data skew and efficient physical plans."""

from __future__ import annotations

import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

from bankmart.operators import ordering
from bankmart.operators.joins import (
    skew_lookup_join,
    skew_many_to_many_join,
    prefilter_by_keys,
    bloom_filter_by_keys,
)
from bankmart.operators.merge import upsert
from bankmart.operators.profiles import profile_keys
from bankmart.operators.sizes import fits_broadcast, is_within_broadcast_threshold
from bankmart.periods import Period
from bankmart.plans import balances, loan_mart, turnover
from bankmart.plans.dimensions import build_account_history
from bankmart.queries.defaults import JANUARY, read
from bankmart.session import settings_for
from bankmart.sources.scratch import materialize
from bankmart.tables import (
    ACCOUNTS,
    BALANCES,
    DEALS,
    HOLIDAYS,
    POSTINGS,
    PRODUCTS,
    RATES,
    TURNOVER,
)
from tests.helpers import to_multiset, make_df, get_executed_plan

ROW_COUNT = 90_000


@pytest.fixture
def many_tasks(spark, without_broadcasts):
    """Use 32 shuffle partitions and disable adaptive query execution."""
    with settings_for(
        spark,
        {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"},
    ):
        yield


def make_skewed_df(spark, hot_key: str) -> DataFrame:
    return spark.range(ROW_COUNT).selectExpr(
        f"IF(id % 3 = 0, {hot_key}, id % 5000) AS key", "id AS row"
    )


def get_largest_task_share(df: DataFrame) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_skew_lookup_join_distributes_hot_key_across_partitions(
    spark, many_tasks, hot_key
):
    facts = make_skewed_df(spark, hot_key)
    lookup = spark.range(4000).selectExpr("id AS key", "-id AS value")
    assert get_largest_task_share(facts.join(lookup, "key", "left")) > 0.33
    assert get_largest_task_share(skew_lookup_join(facts, lookup, ["key"])) < 0.1


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_skew_lookup_join_matches_plain_join(spark, many_tasks, how):
    facts = make_skewed_df(spark, "7")
    lookup = spark.range(6000).selectExpr("id % 4000 AS key", "id AS value")
    assert to_multiset(skew_lookup_join(facts, lookup, ["key"], how)) == to_multiset(
        facts.join(lookup, "key", how)
    )


def test_many_to_many_join_handles_right_side_skew(spark, many_tasks):
    left = spark.range(6000).selectExpr("nullif(id, 9) AS key")
    right = make_skewed_df(spark, "7")
    joined = skew_many_to_many_join(left, right, ["key"])
    assert to_multiset(joined) == to_multiset(left.join(right, "key", "left"))
    assert get_largest_task_share(joined) < 0.1


def test_join_skips_salting_for_uniform_keys(spark, many_tasks):
    facts = spark.range(ROW_COUNT).selectExpr("id % 5000 AS key")
    lookup = spark.range(4000).toDF("key")
    assert "_lane" not in get_executed_plan(
        skew_many_to_many_join(facts, lookup, ["key"])
    )
    assert "_lane" in get_executed_plan(
        skew_many_to_many_join(make_skewed_df(spark, "7"), lookup, ["key"])
    )


def test_prefilters_large_history_by_small_batch_without_shuffle(spark):
    history = spark.range(2_000_000)
    batch = make_df(spark, "id long, value int", [(5, 1), (5, 2), (-1, 3)])
    assert to_multiset(prefilter_by_keys(history, batch, ["id"])) == to_multiset([(5,)])
    assert "hashpartitioning" not in get_executed_plan(
        prefilter_by_keys(history, batch, ["id"])
    )
    assert prefilter_by_keys(history, history, ["id"]) is history


def test_account_history_merges_consecutive_unchanged_versions(spark):
    versions = [
        (day, day, 1, f"30102{day.day}", "А", 34, "810") for day in JANUARY.days()
    ]
    history = build_account_history(
        make_df(spark, ACCOUNTS, versions), ["ledger_account"]
    )
    assert to_multiset(history) == to_multiset(
        [(1, "30102", JANUARY.first, JANUARY.last)]
    )


def test_only_small_lookups_are_broadcast(spark):
    facts = make_skewed_df(spark, "7")
    assert "SortMergeJoin" not in get_executed_plan(
        skew_lookup_join(facts, spark.range(10).toDF("key"), ["key"])
    )
    assert "SortMergeJoin" in get_executed_plan(
        skew_lookup_join(facts, spark.range(10**9).toDF("key"), ["key"])
    )


def test_highly_compressed_duplicates_are_sharded_instead_of_broadcast(spark):
    duplicates = materialize(spark.range(40_000_000).selectExpr("7L AS key"))
    assert is_within_broadcast_threshold(duplicates) and not fits_broadcast(duplicates)
    joined = skew_many_to_many_join(
        spark.range(10).toDF("key"), duplicates, ["key"]
    ).agg(count("*"))
    assert joined.collect()[0][0] == 40_000_009
    sharded_joins = [
        line
        for line in get_executed_plan(joined).splitlines()
        if "Join" in line and "_shard" in line
    ]
    assert sharded_joins and not any("Broadcast" in line for line in sharded_joins)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(1_000_000).selectExpr("nullif(id, 0) AS key")
    keys_df = df.filter("key IS NULL OR key % 100 = 0")
    filtered_df = bloom_filter_by_keys(df, keys_df, ["key"])
    assert keys_df.subtract(filtered_df).isEmpty() and filtered_df.count() < 12_000


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals_match_sequential_calculation(spark, keys):
    rng = random.Random(2)
    amounts = [
        None,
        Decimal("0.00000001"),
        Decimal("-5"),
        Decimal("999999999999999.99999999"),
    ]
    rows = [
        (
            rng.choice([1, 1, 2, rng.randrange(40)]),
            rng.randrange(60),
            rng.choice(amounts),
        )
        for _ in range(2000)
    ]
    rows += [(1, 30, amounts[1])] * 2500
    row_numbers = Counter()
    totals = Counter()
    expected = []
    for key, day, amount in sorted(
        rows, key=lambda row: (row[1], row[0], row[2] is None, row[2])
    ):
        group = key if keys else None
        row_numbers[group] += 1
        totals[group] += amount or 0
        expected.append((key, day, amount, row_numbers[group], totals[group]))
    df = make_df(spark, "key int, day int, amount decimal(23,8)", rows)
    assert to_multiset(
        ordering.with_running_totals(df, keys, ["day", "key", "amount"], col("amount"))
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "place", ["row", "IF(key = 7, 0, row)"], ids=["distinct rows", "identical rows"]
)
def test_running_totals_and_salted_sort_distribute_hot_key(spark, many_tasks, place):
    df = make_skewed_df(spark, "7").selectExpr("key", f"{place} AS place")
    assert (
        get_largest_task_share(
            ordering.with_running_totals(df, ["key"], ["place"], lit(1)).filter(
                "row_no > 0"
            )
        )
        < 0.1
    )
    partition_ids = (
        ordering.sort_with_salt(df, ["key"]).select(spark_partition_id()).collect()
    )
    assert max(to_multiset(partition_ids).values()) < 0.1 * ROW_COUNT


def test_small_upsert_into_large_table_shuffles_only_matched_rows(spark):
    target = spark.range(2_000_000).selectExpr("id", "1 AS value")
    merged = upsert(
        target, make_df(spark, "id long, value int", [(5, 10), (-1, 100)]), ["id"]
    )
    assert tuple(merged.agg(count("*"), F.sum("value")).first()) == (
        2_000_001,
        2_000_109,
    )
    assert get_executed_plan(merged).index("LeftAnti, BuildRight") < get_executed_plan(
        merged
    ).index("Exchange hashpartitioning")


def test_turnover_scans_postings_once_with_predicate_pushdown(spark, data_dir):
    with settings_for(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            turnover.build_account_turnover(
                *read(spark, data_dir, POSTINGS, ACCOUNTS, RATES), JANUARY
            )
        )
    (scan,) = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "ft_posting_f" in line
    ]
    assert (
        "GreaterThanOrEqual(oper_date,2018-01-01)" in scan
        and "LessThanOrEqual(oper_date,2018-01-31)" in scan
    )
    assert "received_at" not in scan
    assert "partial_sum" in plan


def test_nightly_turnover_shuffles_aggregates_once(spark, larger_data_dir):
    # The threshold allows broadcasting the rates, but not the postings or the synthetic accounts.
    with settings_for(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        postings, rates = read(spark, larger_data_dir, POSTINGS, RATES)
        accounts = spark.range(10**6).selectExpr(
            "id AS account_rk",
            "string(id) AS account_number",
            "id % 9 AS currency_rk",
            "DATE '2018-01-01' - int(id % 9) AS data_actual_date",
            "DATE '2018-02-01' AS data_actual_end_date",
        )
        plan = get_executed_plan(
            turnover.build_account_turnover(
                postings, accounts, rates, Period.of_day(JANUARY.last)
            )
        )
    assert "SortMergeJoin" in plan
    assert (
        plan.count("Exchange hashpartitioning")
        - plan.count("Exchange hashpartitioning(currency_rk")
        == 2
    )


def test_balances_shuffle_only_by_account_before_exploding_days(spark, data_dir):
    opening_df = materialize(make_df(spark, BALANCES))
    turnover_df = materialize(make_df(spark, TURNOVER))
    spans = balances.build_balance_spans(
        *read(spark, data_dir, ACCOUNTS), opening_df, turnover_df, JANUARY
    )
    plan = get_executed_plan(balances.expand_daily_balances(spans))
    assert (
        plan.count("Exchange")
        == plan.count("Exchange hashpartitioning(account_rk")
        == 2
    )
    assert plan.index("explode(sequence(") < plan.index("Exchange")


def test_deal_versions_are_partially_deduplicated_before_shuffle(spark, data_dir):
    plan = get_executed_plan(
        loan_mart.deduplicate_deal_versions(*read(spark, data_dir, DEALS))
    )
    assert plan.index("Exchange") < plan.index("row_number(), 1, Partial")


def test_profiles_loan_mart_without_materializing_join_fanout(spark):
    def make_duplicates(table, **values) -> DataFrame:
        df = make_df(spark, table, [{"effective_from_date": JANUARY.first, **values}])
        return df.withColumn("copy", expr("explode(sequence(1, 20000))")).drop("copy")

    row_counts = loan_mart.count_mart_rows(
        make_duplicates(DEALS, deal_rk=1, product_rk=2, deal_name="Auto"),
        make_duplicates(HOLIDAYS, deal_rk=1),
        make_duplicates(PRODUCTS, product_rk=2, product_name="Auto"),
    )
    assert to_multiset(
        profile_keys(row_counts, "deal_rk", loan_mart.VERSION_COLUMN)
    ) == to_multiset([(JANUARY.first, 20_000**3, 1)])
