"""Test that every query with an exact result matches its DuckDB reference SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from bankmart.operators import joins
from bankmart.queries import (
    controls_sql,
    loads_sql,
    loans_sql,
    marts_sql,
    postings_sql,
    reports_sql,
    streams_sql,
)
from bankmart.queries.index import all_queries
from tests.helpers import assert_matches_sql, get_executed_plan

REFERENCE_SQL = {
    name: getattr(module, name.upper())
    for name in all_queries()
    for module in (
        controls_sql,
        loads_sql,
        loans_sql,
        marts_sql,
        postings_sql,
        reports_sql,
        streams_sql,
    )
    if hasattr(module, name.upper())
}

# Together, these queries cover every join code path for tables too large to broadcast.
JOIN_QUERIES = [
    "load_balance_snapshots",
    "f101_same_day",
    "currency_revaluation",
    "loan_mart_fanout_check",
    "holiday_interval_match",
    "connected_borrower_groups",
    "stream_account_turnover",
    "stream_debit_bursts",
]

# These queries use a different code path when joining a large table to a small batch.
BATCH_QUERIES = [
    "load_accounts",
    "load_exchange_rates",
    "stream_account_turnover",
    "stream_account_position",
    "stream_account_upsert",
    "stream_deal_holiday_join",
]
BROADCAST_THRESHOLDS = {"no broadcasts": "-1", "some broadcasts": "5k"}

# These queries have data-dependent control flow.
BRANCHING_QUERIES = [
    "month_end_close",
    "marts_resume_after_stop",
    "late_postings_restatement",
    "turnover_strict_key_gate",
    "loan_column_profile",
    "stream_debit_bursts",
]

CASES = [
    *((name, "samples") for name in REFERENCE_SQL),
    *((name, "odd rows") for name in REFERENCE_SQL),
    *((name, "no broadcasts") for name in JOIN_QUERIES),
    *((name, "some broadcasts") for name in BATCH_QUERIES),
    *((name, "empty tables") for name in BRANCHING_QUERIES),
]


def assert_plan_is_scalable(df: DataFrame) -> None:
    plan = get_executed_plan(df)
    for expensive_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "EvalPython",
    ):
        assert expensive_operator not in plan


@pytest.fixture(scope="module")
def results(request, spark, data_dir, odd_dir, empty_dir):
    """Yield a future per selected case. Small queries are latency-bound, so run them concurrently in separate sessions."""
    scenario_dirs = {
        "odd rows": odd_dir,
        "no broadcasts": odd_dir,
        "empty tables": empty_dir,
    }
    original_write = DataFrameWriter.parquet

    def check_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        assert_plan_is_scalable(writer._df)
        original_write(writer, *args, **kwargs)

    def run_query(name: str, scenario: str) -> tuple[DataFrame, str]:
        session = spark.newSession()
        input_dir = scenario_dirs.get(scenario, data_dir)
        if scenario in BROADCAST_THRESHOLDS:
            session.conf.set(
                "spark.sql.autoBroadcastJoinThreshold", BROADCAST_THRESHOLDS[scenario]
            )
        return all_queries()[name](session, input_dir), input_dir

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=5
    ) as pool:
        # Force hot-key salting even on these small tables.
        patch.setattr(joins, "HOT_KEY_SAMPLE", 1.0)
        patch.setattr(joins, "MIN_SAMPLED_ROWS_PER_LANE", 1)
        # Jobs that write their output return only a file scan, so check their plans at write time.
        patch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
        yield {case: pool.submit(run_query, *case) for case in selected_cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids=" on ".join)
def test_query_matches_reference_sql(results, case):
    result, input_dir = results[case].result()
    assert_matches_sql(result, input_dir, REFERENCE_SQL[case[0]])
    assert_plan_is_scalable(result)
