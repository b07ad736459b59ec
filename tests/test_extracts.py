"""Tests for reading and validating CSV files. All file contents, including corrupt ones, are synthetic."""

from __future__ import annotations

import csv
import random
from decimal import Decimal

import pytest

from bankmart.errors import MissingInputError
from bankmart.operators.extracts import (
    parse_lines,
    summarize_file_validation,
    find_violations,
)
from bankmart.session import settings_for
from bankmart.sources.deliveries import read_delivery
from bankmart.tables import ACCOUNTS, CURRENCIES, DEALS, DELIVERY, F101, PRODUCTS, RATES
from tests.helpers import to_multiset, make_delivery_rows, make_df, jan

RATE_HEADER = ";".join(RATES.columns)


def parse_files(spark, table, *files):
    return parse_lines(
        make_df(spark, DELIVERY, make_delivery_rows(table, *files)), table
    )


def collect_violations(spark, table, *files):
    return sorted(
        map(
            tuple,
            find_violations(parse_files(spark, table, *files), table)
            .drop("target_table")
            .collect(),
        )
    )


def test_reports_column_and_rule_for_each_violation(spark):
    cases = {
        "2018-02-30;;1;1;840": ("data_actual_date", "type"),
        "2018-1-9;;1;1;840": ("data_actual_date", "type"),
        "NULL;;1;1;840": ("data_actual_date", "required"),
        "2018-01-09;;1.0;1;840": ("currency_rk", "type"),
        "2018-01-09;;9223372036854775808;1;840": ("currency_rk", "type"),
        "2018-01-09;; ;1;840": ("currency_rk", "type"),
        "2018-01-09;;1;1e3;840": ("reduced_cource", "type"),
        "2018-01-09;;1;999999.999999995;840": ("reduced_cource", "type"),
        "2018-01-09;;1;0;840": ("reduced_cource", "range"),
        "2018-01-09;;1;0.000000004;840": ("reduced_cource", "range"),
        "2018-01-09;;1;1;840 ": ("code_iso_num", "length"),
        "2018-01-09;;1;1": ("", "shape"),
        '2018-01-09;;1;1;"840': ("", "shape"),
        '2018-01-09;;1;1;8"4"0': ("", "shape"),
        '2018-01-09;;1;1; "84"': ("", "shape"),
    }
    expected = [
        (1, line_no, *violation)
        for line_no, violation in enumerate(cases.values(), start=2)
    ]
    assert collect_violations(spark, RATES, [RATE_HEADER, *cases]) == expected


def test_parses_alternative_value_formats(spark):
    lines = [
        '"Currency_RK";code_iso_num;REDUCED_COURCE;data_actual_date',
        "",
        ' +007 ;"0;""";1.000000005; 09.01.2018',
    ]
    parsed_df = parse_files(spark, RATES, lines).filter("is_data").select("value.*")
    assert to_multiset(parsed_df) == to_multiset(
        [(jan(9), None, 7, Decimal("1.00000001"), '0;"')]
    )


def test_invalid_header_suppresses_other_violations_in_file(spark):
    headers = [
        RATE_HEADER + ";extra",
        RATE_HEADER + ";CURRENCY_RK",
        "currency_rk",
        '"' + RATE_HEADER,
        "",
    ]
    violations = collect_violations(
        spark, RATES, *([header, "nonsense"] for header in headers)
    )
    assert violations == [(file_no, 1, "", "header") for file_no in range(1, 6)]
    assert collect_violations(spark, PRODUCTS, ["PRODUCT_RK", "1"]) == [
        (1, 1, "", "header")
    ]


def test_deduplicates_identical_lines_but_rejects_same_key_with_different_text(spark):
    duplicate_lines = [
        RATE_HEADER,
        "2018-01-09;;1;1.0;",
        '"2018-01-09";NULL;"1";1.0;""',
    ]
    conflicting_lines = [
        RATE_HEADER,
        "2018-01-09;;1;1.0;",
        "2018-01-09;;1;1.00;",
        "2018-01-10;;1;1;",
    ]
    summary_df = summarize_file_validation(
        parse_files(spark, RATES, duplicate_lines, conflicting_lines, [RATE_HEADER]),
        RATES,
    ).drop("target_table")
    assert to_multiset(summary_df) == to_multiset(
        [(1, 2, 1, 0, True), (2, 3, 0, 2, False), (3, 0, 0, 0, True)]
    )


def test_identical_lines_in_report_files_are_key_violations(spark):
    line = "2018-01-01;2018-01-31;;30102" + ";" * 13
    assert collect_violations(spark, F101, ["any header", line, line]) == [
        (1, 2, "", "key"),
        (1, 3, "", "key"),
    ]


def test_null_tokens_do_not_apply_to_positional_files(spark):
    parsed_df = parse_files(spark, DEALS, ['"ignored', '1,"",NULL' + "," * 10]).filter(
        "is_data"
    )
    assert to_multiset(
        parsed_df.select("value.deal_num", "value.deal_name", "value.deal_sum")
    ) == to_multiset([("", "NULL", None)])
    assert collect_violations(spark, DEALS, ["", "NULL" + "," * 12]) == [
        (1, 2, "deal_rk", "type")
    ]


def test_parses_very_long_quoted_field_without_truncation(spark):
    name = 'ab"c,\n' * 100_000
    lines = ["product_name", '"' + name.replace('"', '""') + '"']
    assert (
        parse_files(spark, PRODUCTS, lines).filter("is_data").first().value.product_name
        == name
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_reads_multiline_fields_across_input_splits(spark, tmp_path, line_end):
    rng = random.Random(3)
    fragments = ["я", '"', ",", "\n", "\r\n", "\n\n", "\r", " "]
    rows = [
        (product_key, "p" + "".join(rng.choices(fragments, k=rng.randint(0, 5))))
        for product_key in range(800)
    ]
    path = tmp_path / "new + 100% products.csv"
    with path.open("w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [("product_rk", "product_name"), *rows]
        )
    with settings_for(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        records_df = read_delivery(spark, str(path), [PRODUCTS])
    parsed_df = parse_lines(records_df, PRODUCTS).filter("is_data").orderBy("line_no")
    assert [
        tuple(row)
        for row in parsed_df.select("value.product_rk", "value.product_name").collect()
    ] == rows


def test_reads_field_spanning_many_lines_from_file(spark, tmp_path):
    name = 'a "line", 1\n' * 20_000
    with (tmp_path / "product.csv").open("w", newline="") as file:
        csv.writer(file).writerows(
            [("product_rk", "product_name"), (1, name), (2, "short")]
        )
    parsed_df = parse_lines(
        read_delivery(spark, str(tmp_path), [PRODUCTS]), PRODUCTS
    ).filter("is_data")
    assert dict(
        parsed_df.select("value.product_rk", "value.product_name").collect()
    ) == {1: name, 2: "short"}


def test_reports_stray_and_unclosed_quotes_without_merging_subsequent_lines(
    spark, tmp_path
):
    (tmp_path / "product.csv").write_text(
        'product_name\nst"ray\na\nb\nc\nstray"\n"never closed\nd\n'
    )
    records_df = read_delivery(spark, str(tmp_path), [PRODUCTS])
    assert records_df.count() == 8
    assert to_multiset(
        find_violations(parse_lines(records_df, PRODUCTS), PRODUCTS).select("line_no")
    ) == to_multiset([(2,), (6,), (7,)])


def test_file_on_disk_requires_readable_header_even_when_header_is_ignored(
    spark, tmp_path
):
    row = b"\n1" + b"," * 12
    contents = [
        b"",
        b"\xef\xbb\xbf",
        b'a"b' + row,
        b"\xe0\r" + row,
        b'\xef\xbb\xbf"any\nheader"' + row,
    ]
    for file_no, content in enumerate(contents, start=1):
        (tmp_path / f"deal_info_{file_no}.csv").write_bytes(content)
    violations_df = find_violations(
        parse_lines(read_delivery(spark, str(tmp_path), [DEALS]), DEALS), DEALS
    )
    assert to_multiset(violations_df.select("file_no", "rule")) == to_multiset(
        (file_no, "header") for file_no in (1, 2, 3, 4)
    )


def test_rejects_non_utf8_file(spark, tmp_path):
    (tmp_path / "product.csv").write_bytes(
        "product_name\r\nAuto\r\nИпотека\r\n".encode("cp1251")
    )
    parsed_df = parse_lines(read_delivery(spark, str(tmp_path), [PRODUCTS]), PRODUCTS)
    assert to_multiset(
        find_violations(parsed_df, PRODUCTS).select("line_no", "rule")
    ) == to_multiset([(3, "shape")])


def test_files_are_mapped_to_tables_and_numbered_in_natural_order(spark, tmp_path):
    (tmp_path / "md_account_d").mkdir()
    for name in (
        "md_account_d/10.csv",
        "md_account_d/9.csv",
        "md_currency_d_2.csv",
        "md_currency_d.csv",
        "notes.csv",
    ):
        (tmp_path / name).write_text(name)
    records_df = read_delivery(spark, str(tmp_path), [ACCOUNTS, CURRENCIES, RATES])
    assert to_multiset(records_df) == to_multiset(
        make_delivery_rows(ACCOUNTS, ["md_account_d/9.csv"], ["md_account_d/10.csv"])
        + make_delivery_rows(CURRENCIES, ["md_currency_d.csv"], ["md_currency_d_2.csv"])
    )


def test_raises_on_missing_or_empty_location(spark, tmp_path):
    for location in ("", str(tmp_path / "nowhere"), str(tmp_path)):
        with pytest.raises(MissingInputError):
            read_delivery(spark, location, [DEALS])
