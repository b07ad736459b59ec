"""Test that results do not depend on the order of tied rows when a sort spills to disk."""

from __future__ import annotations

import pytest

from bankmart.queries.index import all_queries
from tests.helpers import assert_matches_sql
from tests.test_queries_match_sql import REFERENCE_SQL

# These queries sort on keys that may have ties.
WINDOW_QUERIES = [
    "holiday_interval_match",
    "account_history_repair",
    "account_balance_same_day",
    "dormant_account_spells",
    "deal_holiday_spells",
    "audit_run_durations",
]


@pytest.mark.parametrize("name", WINDOW_QUERIES)
def test_query_matches_reference_sql_when_sorts_spill(
    spark, larger_data_dir, forced_spills, name
):
    assert_matches_sql(
        all_queries()[name](spark, larger_data_dir),
        larger_data_dir,
        REFERENCE_SQL[name],
    )
