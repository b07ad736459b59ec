from __future__ import annotations

import math

import pytest

from bankmart.plans.estimates import find_heavy_hitter_accounts


@pytest.fixture(params=["larger_data_dir", "odd_dir", "empty_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_finds_heavy_hitters_when_cardinality_far_exceeds_sketch_capacity(spark):
    account_expr = (
        "CASE WHEN id % 400 = 0 THEN -1 WHEN id % 1200 = 1 THEN -2 ELSE id END"
    )
    postings_df = spark.range(2_000_000).selectExpr(
        "DATE '2018-01-09' AS oper_date",
        f"{account_expr} AS credit_account_rk",
        "id AS debet_account_rk",
        "1 AS credit_amount",
        "1 AS debet_amount",
    )
    assert [
        tuple(row) for row in find_heavy_hitter_accounts(postings_df).collect()
    ] == [("credit", -1, pytest.approx(5_000, abs=2_000))]
