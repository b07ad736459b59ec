from __future__ import annotations

from datetime import date

import pytest

from bankmart.jobs import loans
from bankmart.operators.duplicates import (
    find_duplicate_entities,
    deduplicate_by_key,
    symmetric_difference,
)
from bankmart.operators.profiles import profile_keys
from bankmart.plans.loan_mart import VERSION_COLUMN, duplicated_deals
from bankmart.queries import loans as queries
from bankmart.sources.warehouse import Dump, Warehouse
from bankmart.tables import DEALS, HOLIDAYS, LOAN_MART, PRODUCTS
from tests.helpers import to_multiset, make_df, write_dump

V1, V2 = date(2023, 1, 1), date(2023, 3, 15)
PRODUCT_HEADER = "product_rk,product_name,effective_from_date\n"


@pytest.fixture
def lender(spark, tmp_path) -> Warehouse:
    deals = [
        (1, V1, 10, "Auto"),
        (2, V1, 20, "Home"),
        (2, V2, 20, "Home"),
        (3, V2, 10, "Other"),
    ]
    rows_by_table = {
        DEALS: [
            dict(zip(("deal_rk", VERSION_COLUMN, "product_rk", "deal_name"), deal))
            for deal in deals
        ],
        HOLIDAYS: [
            {"deal_rk": 1, VERSION_COLUMN: V1},
            {"deal_rk": 3, VERSION_COLUMN: V2},
        ],
        PRODUCTS: [
            (10, "Auto", V1),
            (10, "Auto", V1),
            (10, "Auto", V2),
            (20, "Home", V1),
        ],
    }
    return Warehouse(
        spark,
        str(tmp_path / "lender"),
        Dump(spark, write_dump(tmp_path / "dump", rows_by_table)),
    )


def read_loan_mart(warehouse: Warehouse):
    return to_multiset(
        warehouse.read(LOAN_MART).select("deal_rk", VERSION_COLUMN, "product_name")
    )


def test_duplicate_product_causes_join_fanout_in_mart(lender):
    assert loans.rebuild_mart(lender) == 5
    assert read_loan_mart(lender) == to_multiset(
        [
            (1, V1, "Auto"),
            (1, V1, "Auto"),
            (2, None, "Home"),
            (2, None, None),
            (3, V2, None),
        ]
    )
    assert to_multiset(
        duplicated_deals(lender.read(LOAN_MART)).select("deal_rk")
    ) == to_multiset([(1,), (1,), (2,), (2,)])


def test_detects_and_removes_duplicate_products(lender):
    original_df = lender.read(PRODUCTS)
    assert to_multiset(
        profile_keys(original_df, "product_rk", VERSION_COLUMN)
    ) == to_multiset([(V1, 3, 2), (V2, 1, 1)])
    assert to_multiset(
        find_duplicate_entities(original_df, "product_rk", VERSION_COLUMN)
    ) == to_multiset(original_df.filter("product_rk = 10"))
    assert [loans.deduplicate(lender, PRODUCTS) for _ in range(2)] == [3, 3]
    assert symmetric_difference(original_df, lender.read(PRODUCTS)).isEmpty()


def test_repairs_mart_from_csv_files_end_to_end(lender, tmp_path):
    (tmp_path / "deal_info.csv").write_text("header\n4,,Home,,,,,,,20,,2023-03-15,\n")
    (tmp_path / "product.csv").write_text(
        PRODUCT_HEADER + "20,Home,2023-03-15\n20,Home,2023-03-15\n"
    )
    remaining_duplicates_df = loans.repair(lender, str(tmp_path), [V2])
    assert read_loan_mart(lender) == to_multiset(
        [(1, V1, "Auto"), *[(2, None, "Home")] * 2, (3, V2, None), (4, None, "Home")]
    )
    assert to_multiset(remaining_duplicates_df.select("deal_rk")) == to_multiset(
        [(2,), (2,)]
    )
    assert ("product", V1, 3, 2) in to_multiset(
        lender.findings("loan_profile").drop("run")
    )


def test_append_deals_is_not_idempotent(warehouse, tmp_path):
    (tmp_path / "deals.csv").write_text("header\n4,,,,,,,,,,,,\n")
    assert [
        loans.append_deals(warehouse, str(tmp_path / "deals.csv")) for _ in range(2)
    ] == [1, 1]
    assert warehouse.read(DEALS).count() == 2


def test_rejects_product_file_only_for_violations_in_selected_lines(
    warehouse, tmp_path
):
    # The unparseable IDs and the truncated line are synthetic.
    (tmp_path / "product_1.csv").write_text(
        PRODUCT_HEADER + "1,NA,2023-01-01\nx,Bad,2023-03-15\n2,Dots,01.01.2023\n"
    )
    (tmp_path / "product_2.csv").write_text(
        PRODUCT_HEADER + "3,Fine,2023-01-01\nx,Bad,2023-01-01\n"
    )
    (tmp_path / "product_3.csv").write_text(
        PRODUCT_HEADER + "4,Fine,2023-01-01\n5,Cut\n"
    )
    loans.append_product_versions(warehouse, str(tmp_path), [V1])
    assert to_multiset(warehouse.read(PRODUCTS)) == to_multiset([(1, None, V1, None)])


def test_deduplication_keeps_same_intact_row_regardless_of_input_order(spark):
    rows = [(None, "b", 1), (None, None, 0), (None, "a", None), (None, "a", 9)]
    for input_rows in (rows, rows[::-1]):
        assert to_multiset(
            deduplicate_by_key(
                make_df(spark, "k int, a string, b int", input_rows), ["k"]
            )
        ) == to_multiset([(None, "a", 9)])


@pytest.mark.parametrize(
    ("query", "order"),
    [
        (queries.duplicate_deal_rows, [VERSION_COLUMN, "deal_rk"]),
        (queries.duplicate_holiday_rows, [VERSION_COLUMN, "deal_rk"]),
        (
            queries.duplicate_product_rows,
            ["source_table", VERSION_COLUMN, "product_rk"],
        ),
    ],
)
def test_duplicates_are_sorted_with_nulls_last(spark, odd_dir, query, order):
    sort_keys = [
        [(row[column] is None, row[column]) for column in order]
        for row in query(spark, odd_dir).collect()
    ]
    assert len(sort_keys) > 50 and sort_keys == sorted(sort_keys)
