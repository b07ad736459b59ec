"""Tests for read-only diagnostics on the stored loan tables. All rows and files are synthetic."""

from __future__ import annotations

from bankmart import cli
from bankmart.jobs import diagnosis, loans
from bankmart.queries.loans import duplicate_mart_rows
from bankmart.tables import DEALS, HOLIDAYS, LOAN_MART, PRODUCTS, STAGED_PRODUCTS
from tests.helpers import to_multiset, make_df, jan


def make_deal_versions(*deal_keys: int) -> list[dict]:
    return [
        {"deal_rk": deal_key, "effective_from_date": jan(1)} for deal_key in deal_keys
    ]


def test_detects_duplicate_present_only_in_stored_mart(spark, warehouse):
    for table in (DEALS, HOLIDAYS):
        warehouse.create(table, make_df(spark, table, make_deal_versions(1, 2)))
    loans.rebuild_mart(warehouse)
    warehouse.append(LOAN_MART, make_df(spark, LOAN_MART, make_deal_versions(2)))
    warehouse.append(DEALS, make_df(spark, DEALS, make_deal_versions(3)))
    original_files = warehouse.read(LOAN_MART).inputFiles()

    assert to_multiset(
        duplicate_mart_rows(spark, warehouse.root).select("deal_rk")
    ) == to_multiset([(2,), (2,)])
    assert (LOAN_MART.name, jan(1), 3, 2) in to_multiset(
        diagnosis.profile_loans(warehouse)
    )
    expected = [(2, jan(1), 2, 1, 0, 1, True), (3, None, 0, 1, 1, 0, False)]
    assert to_multiset(diagnosis.audit_loan_mart(warehouse)) == to_multiset(expected)
    assert to_multiset(
        warehouse.findings("loan_mart_profile").drop("run")
    ) == to_multiset([(jan(1), 3, 2)])
    assert warehouse.findings("duplicated_deals").count() == 2
    assert warehouse.read(LOAN_MART).inputFiles() == original_files


def test_compares_staged_products_for_any_date(spark, warehouse, capsys):
    warehouse.create(PRODUCTS, make_df(spark, PRODUCTS, [(1, "Same", jan(2))]))
    staged_rows = [(1, "Same", jan(2)), (2, "New", jan(2)), (3, "Later", jan(3))]
    warehouse.create(STAGED_PRODUCTS, make_df(spark, PRODUCTS, staged_rows))
    assert (
        cli.main(["--warehouse", warehouse.root, "compare-products", "2018-01-02"]) == 0
    )
    output = capsys.readouterr().out
    assert [name in output for name in ("Same", "New", "Later")] == [False, True, False]


def test_reconciles_valid_lines_of_invalid_file(spark, warehouse, tmp_path):
    stored_rows = [(1, "Same", jan(2)), (2, "Old", jan(2)), (4, "Other day", jan(3))]
    warehouse.create(PRODUCTS, make_df(spark, PRODUCTS, stored_rows))
    lines = [
        "1,Same,02.01.2018",
        "2,Renamed,2018-01-02",
        "3,New,2018-01-02",
        "3,New,2018-01-02",
        "x,Broken,2018-01-02",
    ]
    (tmp_path / "product.csv").write_text(
        "\n".join(["product_rk,product_name,effective_from_date", *lines])
    )
    summary_df = diagnosis.reconcile_delivery(warehouse, str(tmp_path), [jan(2)])
    assert to_multiset(summary_df) == to_multiset(
        [("product", jan(2), 4, 2, 2, 1, 1, 1)]
    )
    diff_df = warehouse.findings("differing_rows/product").select(
        "side", "product_name"
    )
    assert to_multiset(diff_df) == to_multiset(
        [("stored", "Old"), ("delivered", "Renamed"), ("delivered", "New")]
    )
    assert to_multiset(
        warehouse.findings("unreconciled_lines/product").select("line_no", "rule")
    ) == to_multiset([(6, "type")])
