"""Tests that mart builds keep shuffles small and rows per task bounded at any scale. All rows are synthetic."""

from __future__ import annotations

import random
import re
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col, spark_partition_id

from bankmart.functions.money import shuffle_with_compact_amounts
from bankmart.jobs import close, loads, marts
from bankmart.operators import sizes
from bankmart.plans.balances import find_changed_balances
from bankmart.plans.turnover import build_account_turnover
from bankmart.queries.defaults import JANUARY, JANUARY_REPORT_DATE, QUARTER, read
from bankmart.queries.index import all_queries
from bankmart.session import settings_for
from bankmart.sources.warehouse import Dump, Warehouse
from bankmart.tables import (
    ACCOUNTS,
    BALANCES,
    CHART,
    DELIVERY,
    F101,
    POSTINGS,
    RATES,
    SNAPSHOTS,
    TURNOVER,
)
from tests import small_bank
from tests.helpers import (
    assert_matches_sql,
    to_multiset,
    make_delivery_rows,
    make_df,
    jan,
    get_executed_plan,
    write_dump,
)
from tests.test_queries_match_sql import REFERENCE_SQL

ROWS_PER_TASK = 4000

# Queries that write at least one month of balances.
WRITE_QUERIES = [
    "f101_multi_period",
    "f101_period_breaks",
    "f101_strict_key_gate",
    "month_end_close",
    "marts_resume_after_stop",
    "account_balance_backfill",
    "f101_filing_checks",
    "f101_hand_corrections",
    "f101_import_merge",
    "f101_report",
    "late_postings_restatement",
]


@pytest.fixture(scope="module")
def bank_dir(tmp_path_factory) -> str:
    rng, days = random.Random(3), QUARTER.days()
    currency_by_account = {
        account: rng.choice([(34, "810"), (35, "840")]) for account in range(1200)
    }

    def make_amount() -> Decimal:
        return Decimal(rng.randrange(10**9)).scaleb(rng.choice([-2, -8]))

    def make_account_version(account: int, start_date: date, end_date: date) -> tuple:
        account_number = rng.choice(["30102", "40702"]) + f"{rng.randrange(10**15):015}"
        return (
            start_date,
            end_date,
            account,
            account_number,
            rng.choice("АП"),
            *currency_by_account[account],
        )

    def make_posting() -> tuple:
        received_at = rng.choice([small_bank.ON_TIME_TIMESTAMP, datetime(2018, 4, 1)])
        return (
            rng.choice(days),
            rng.randrange(1250),
            rng.randrange(1250),
            make_amount(),
            make_amount(),
            received_at,
        )

    base_versions = [
        make_account_version(
            account, jan(1), QUARTER.last if account % 9 else rng.choice(days)
        )
        for account in currency_by_account
    ]
    rows_by_table = {
        ACCOUNTS: base_versions
        + [make_account_version(account, jan(8), jan(17)) for account in range(100)],
        SNAPSHOTS: [
            (JANUARY.eve, account, currency, make_amount())
            for account, (currency, _) in currency_by_account.items()
        ],
        POSTINGS: [make_posting() for _ in range(30_000)],
        RATES: small_bank.ROWS[RATES],
        CHART: small_bank.ROWS[CHART],
    }
    return write_dump(tmp_path_factory.mktemp("large_bank"), rows_by_table)


@pytest.fixture
def small_tasks(spark, monkeypatch):
    """Simulate a large dataset by lowering the task size and allowing only the rates table to be broadcast."""
    monkeypatch.setattr(sizes, "SORTED_ROWS_PER_TASK", ROWS_PER_TASK)
    with settings_for(
        spark,
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.autoBroadcastJoinThreshold": "4k",
        },
    ):
        yield


@pytest.fixture
def large_bank(spark, tmp_path, bank_dir, small_tasks) -> Warehouse:
    return Warehouse(spark, str(tmp_path), Dump(spark, bank_dir))


@pytest.fixture
def written_plans(monkeypatch) -> dict[str, str]:
    """Capture the physical plan of the latest Parquet write to each path."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str, **options) -> None:
        plans[path] = get_executed_plan(writer._df)
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def test_amounts_are_shuffled_as_compact_decimals_without_precision_loss(spark):
    max_amount = "999999999999999.99999999"
    amounts = [
        None,
        0,
        "0.005",
        "-0.005",
        "0.00000001",
        "-12.34",
        max_amount,
        f"-{max_amount}",
    ]
    balances_df = make_df(
        spark,
        BALANCES,
        [
            (jan(1), 1, balance, balance_rub)
            for balance in amounts
            for balance_rub in amounts
        ],
    )
    balances_df = balances_df.selectExpr(
        "*",
        "balance_out - balance_out_rub AS flow",
        "balance_out_rub - balance_out AS flow_rub",
    )

    def check_precision_and_shuffle(compact_df: DataFrame) -> DataFrame:
        assert all(
            getattr(field.dataType, "precision", 0) <= 18 for field in compact_df.schema
        )
        return compact_df.repartition(3)

    shuffled_df = shuffle_with_compact_amounts(balances_df, check_precision_and_shuffle)
    assert shuffled_df.dtypes == balances_df.dtypes and to_multiset(
        shuffled_df
    ) == to_multiset(balances_df)


def test_aggregated_turnover_is_shuffled_once_for_join_and_write(
    large_bank, bank_dir, written_plans
):
    marts.fill_turnover(large_bank, JANUARY)
    plan = written_plans[large_bank.path(TURNOVER)]
    assert plan[: plan.index("HashAggregate(keys=[on_date")].count("Exchange") == 1
    assert_matches_sql(
        large_bank.read(TURNOVER), bank_dir, REFERENCE_SQL["account_turnover_backfill"]
    )


def test_large_date_partitions_are_split_into_files_sorted_by_account(large_bank):
    marts.backfill(large_bank, JANUARY)
    for table, expected_file_count in [(TURNOVER, 2), (BALANCES, 3)]:
        part_files = [
            pq.ParquetFile(path)
            for path in Path(large_bank.path(table)).glob(
                f"on_date={jan(20)}/*.parquet"
            )
        ]
        assert len(part_files) == expected_file_count
        for part_file in part_files:
            accounts = part_file.read()["account_rk"].to_pylist()
            assert (
                accounts == sorted(accounts)
                and len(accounts) * marts.DAYS_PER_TASK <= ROWS_PER_TASK
            )
            assert part_file.metadata.row_group(0).column(0).compression == "ZSTD"


@pytest.mark.parametrize("name", ["backdated_corrections_restatement"])
def test_results_are_unchanged_when_date_partitions_span_multiple_tasks(
    spark, bank_dir, small_tasks, name
):
    assert_matches_sql(
        all_queries()[name](spark, bank_dir), bank_dir, REFERENCE_SQL[name]
    )


def test_balance_and_report_shuffles_are_sized_by_input_row_count(
    large_bank, written_plans
):
    close.rebuild(large_bank, JANUARY, [JANUARY_REPORT_DATE])
    row_count = large_bank.read(TURNOVER).count()
    for table in (BALANCES, F101):
        shuffle_match = re.search(
            r"Exchange hashpartitioning\(account_rk#\w+, (\d+)\)",
            written_plans[large_bank.path(table)],
        )
        assert row_count / int(shuffle_match[1]) <= ROWS_PER_TASK


def get_max_rows_per_task(df: DataFrame) -> int:
    return max(
        to_multiset(
            row[-1:] for row in df.withColumn("task", spark_partition_id()).collect()
        ).values()
    )


def test_unmaterialized_turnover_joins_accounts_in_bounded_tasks(
    spark, bank_dir, small_tasks
):
    turnover_df = build_account_turnover(
        *read(spark, bank_dir, POSTINGS, ACCOUNTS, RATES), QUARTER
    )
    assert get_max_rows_per_task(turnover_df) <= ROWS_PER_TASK


@pytest.mark.parametrize(
    "name", ["currency_revaluation", "account_balance_same_day", "dropped_balances"]
)
def test_daily_balances_use_more_partitions_than_session_default(
    spark, bank_dir, small_tasks, name
):
    result_df = all_queries()[name](spark, bank_dir)
    assert get_max_rows_per_task(result_df) < 0.15 * result_df.count()
    assert_matches_sql(result_df, bank_dir, REFERENCE_SQL[name])


def test_old_and_new_balances_are_compared_in_bounded_tasks(large_bank):
    marts.backfill(large_bank, JANUARY)
    old_df = large_bank.read(BALANCES)
    changes_df = find_changed_balances(
        old_df, old_df.withColumn("balance_out", col("balance_out") + 1)
    )
    assert (
        changes_df.count() == old_df.count()
        and get_max_rows_per_task(changes_df) <= ROWS_PER_TASK
    )


@pytest.mark.parametrize("name", WRITE_QUERIES)
def test_stored_balances_are_aggregated_in_bounded_tasks(
    spark, bank_dir, small_tasks, written_plans, name
):
    result_df = all_queries()[name](spark, bank_dir)
    paths = {Path(path).name: path for path in written_plans}
    shuffle_match = re.search(
        r"Exchange hashpartitioning\(account_rk#\w+, (\d+)\)",
        written_plans[paths[BALANCES.name]],
    )
    assert (
        spark.read.parquet(paths[TURNOVER.name]).count() / int(shuffle_match[1])
        <= ROWS_PER_TASK
    )
    assert_matches_sql(result_df, bank_dir, REFERENCE_SQL[name])


def assert_aggregated_in_bounded_tasks(
    postings_df: DataFrame, written_plans: dict[str, str]
) -> None:
    """Assert that posting legs are partially aggregated before a shuffle with enough partitions even if every key is unique."""
    shuffle_pattern = r"Exchange hashpartitioning\(on_date#\w+, account_rk#\w+, (\d+)\).*\n.*partial_sum\(credit_amount"
    num_partitions = min(
        map(int, re.findall(shuffle_pattern, "\n".join(written_plans.values()))),
        default=1,
    )
    assert 2 * postings_df.count() / num_partitions <= ROWS_PER_TASK


@pytest.mark.parametrize(
    "name",
    [
        "f101_multi_period",
        "f101_period_breaks",
        "f101_strict_key_gate",
        "marts_resume_after_stop",
        "account_balance_backfill",
        "f101_filing_checks",
        "f101_hand_corrections",
        "f101_import_merge",
        "f101_report",
    ],
)
def test_postings_are_aggregated_in_bounded_tasks(
    spark, bank_dir, small_tasks, written_plans, name
):
    all_queries()[name](spark, bank_dir)
    assert_aggregated_in_bounded_tasks(*read(spark, bank_dir, POSTINGS), written_plans)


def test_aggregation_scope_splits_scan_and_restores_settings_on_error(
    spark, bank_dir, small_tasks
):
    (postings_df,) = read(spark, bank_dir, POSTINGS)
    with settings_for(spark, {"spark.sql.files.openCostInBytes": "1"}):
        original_conf = spark.conf.getAll
        with pytest.raises(ZeroDivisionError), sizes.aggregation_settings_scope(
            postings_df, groups_per_row=2
        ):
            assert (
                2 * postings_df.count() / postings_df.select("*").rdd.getNumPartitions()
                <= ROWS_PER_TASK
            )
            raise ZeroDivisionError
        assert spark.conf.getAll == original_conf


def test_postings_are_aggregated_in_bounded_tasks_without_stored_mart(
    spark, bank_dir, small_tasks, written_plans
):
    all_queries()["account_balance_same_day"](spark, bank_dir)
    assert_aggregated_in_bounded_tasks(*read(spark, bank_dir, POSTINGS), written_plans)


def test_posting_lines_are_deduplicated_in_bounded_tasks(
    warehouse, tmp_path, small_tasks, written_plans
):
    header = "oper_date;credit_account_rk;debet_account_rk;credit_amount;debet_amount"
    lines = [f"{jan(9)};{account};1;2.50;2.50" for account in range(3 * ROWS_PER_TASK)]
    location = write_dump(
        tmp_path / "delivery",
        {DELIVERY: make_delivery_rows(POSTINGS, [header, *lines, *lines[:100]])},
    )
    assert loads.load_detail_layer(warehouse, location)[POSTINGS.name] == len(lines)
    shuffle_match = re.search(
        r"Exchange hashpartitioning\(texts#\w+, (\d+)\)",
        written_plans[warehouse.path(POSTINGS)],
    )
    assert len(lines) / int(shuffle_match[1]) <= ROWS_PER_TASK


def test_month_end_close_aggregates_period_postings_in_bounded_tasks(
    spark, bank_dir, small_tasks, written_plans
):
    all_queries()["month_end_close"](spark, bank_dir)
    (postings_df,) = read(spark, bank_dir, POSTINGS)
    assert_aggregated_in_bounded_tasks(
        postings_df.filter(JANUARY.holds("oper_date")), written_plans
    )


@pytest.fixture
def turnover_scans(monkeypatch) -> list[tuple[int, int]]:
    """Capture the row count and partition count of each turnover mart scan that feeds a write."""
    scans = []
    original_write = DataFrameWriter.parquet

    def capture_scans_and_write(writer: DataFrameWriter, path: str, **options) -> None:
        leaves = (
            writer._df.select("*")._jdf.queryExecution().sparkPlan().collectLeaves()
        )
        for leaf in map(leaves.apply, range(leaves.size())):
            input_files = (
                list(leaf.relation().inputFiles())
                if leaf.nodeName().startswith("Scan parquet")
                else []
            )
            if any(f"/{TURNOVER.name}/" in input_file for input_file in input_files):
                row_count = sum(
                    pq.read_metadata(input_file).num_rows for input_file in input_files
                )
                scans.append((row_count, leaf.inputRDD().getNumPartitions()))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_scans_and_write)
    return scans


@pytest.mark.parametrize(
    "name",
    [
        "f101_period_breaks",
        "f101_strict_key_gate",
        "marts_resume_after_stop",
        "f101_filing_checks",
        "f101_hand_corrections",
        "f101_import_merge",
        "f101_report",
    ],
)
def test_stored_turnover_is_read_in_bounded_tasks(
    spark, bank_dir, small_tasks, turnover_scans, name
):
    with settings_for(spark, {"spark.sql.files.minPartitionNum": "1"}):
        original_conf = spark.conf.getAll
        all_queries()[name](spark, bank_dir)
        assert spark.conf.getAll == original_conf
    assert (
        max(row_count / num_partitions for row_count, num_partitions in turnover_scans)
        <= ROWS_PER_TASK
    )


@pytest.mark.parametrize("fill", [marts.fill_turnover, marts.fill_balances])
def test_inactive_account_versions_are_sorted_in_bounded_tasks(
    spark, tmp_path, small_tasks, written_plans, fill
):
    versions = [
        (jan(1), jan(31), key, f"40702{key:015}", "А", 34, "810")
        for key in range(3 * ROWS_PER_TASK)
    ]
    dump = Dump(
        spark, write_dump(tmp_path / "dump", small_bank.ROWS | {ACCOUNTS: versions})
    )
    fill(Warehouse(spark, str(tmp_path / "bank"), dump), JANUARY)
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(account_rk#\w+, (\d+)\)",
        "\n".join(written_plans.values()),
    )
    assert len(versions) / min(map(int, partition_counts)) <= ROWS_PER_TASK
