"""Tests for loading files into warehouse tables. All file contents, including invalid ones, are synthetic."""

from __future__ import annotations

import pytest

from bankmart.errors import ConstraintError
from bankmart.jobs import loads, screening, setup
from bankmart.operators.merge import upsert
from bankmart.queries import loads as queries
from bankmart.queries.loads_sql import EXTRACT_FILE_VERDICTS, LOAD_POSTINGS
from bankmart.sources.warehouse import Dump
from bankmart.tables import (
    ALL_TABLES,
    AUDIT_LOG,
    CURRENCIES,
    DELIVERY,
    KEYED_LEDGER_TABLES,
    POSTING_EXTRACT,
    RATES,
    SNAPSHOTS,
)
from tests.helpers import (
    to_multiset,
    make_delivery_rows,
    make_df,
    jan,
    get_executed_plan,
    run_sql,
    write_dump,
)

POSTING_HEADER = "oper_date;credit_account_rk;debet_account_rk;credit_amount"


def test_upsert_overwrites_with_nulls_and_keeps_absent_columns(spark):
    target_df = make_df(
        spark, "id int, a string, b string", [(1, "old", "kept"), (2, "old", "old")]
    )
    updates_df = make_df(spark, "id int, a string", [(1, None), (3, "new")])
    assert to_multiset(upsert(target_df, updates_df, ["id"])) == to_multiset(
        [(1, None, "kept"), (2, "old", "old"), (3, "new", None)]
    )


def test_upserts_files_in_order_and_skips_rejected_files(spark, warehouse):
    warehouse.create(
        SNAPSHOTS,
        make_df(
            spark,
            SNAPSHOTS,
            [(jan(1), 1, 5, 10), (jan(1), 2, 5, 20), (jan(2), 1, 5, 30)],
        ),
    )
    unaffected_partition_files = warehouse.read(SNAPSHOTS, [jan(2)]).inputFiles()
    delivery_rows = make_delivery_rows(
        SNAPSHOTS,
        ["on_date;account_rk;currency_rk;balance_out", "2018-01-01;1;6;11"],
        [
            "ON_DATE;BALANCE_OUT;ACCOUNT_RK",
            "2018-01-01;NA;1",
            "2018-01-03;40;1",
            "2018-01-03;40;1",
        ],
        ["on_date;account_rk;balance_out", "2018-01-01;2;99", "2018-01-01;3;-1"],
    )
    expected = [
        (jan(1), 1, 6, None),
        (jan(1), 2, 5, 20),
        (jan(2), 1, 5, 30),
        (jan(3), 1, None, 40),
    ]
    for _ in range(2):
        assert (
            loads.upsert_files(
                warehouse, make_df(spark, DELIVERY, delivery_rows), SNAPSHOTS
            )
            == 3
        )
        assert to_multiset(warehouse.read(SNAPSHOTS)) == to_multiset(expected)
    assert (
        warehouse.read(SNAPSHOTS, [jan(2)]).inputFiles() == unaffected_partition_files
    )
    rejected_df = (
        warehouse.findings("refused_files/ft_balance_f").drop("run").distinct()
    )
    assert to_multiset(rejected_df) == to_multiset(
        [("ft_balance_f", 3, 3, "balance_out", "range")]
    )
    validation_df = warehouse.findings("file_verdicts/ft_balance_f").drop(
        "run", "target_table"
    )
    assert to_multiset(validation_df) == to_multiset(
        [(1, 1, 1, 0, True), (2, 3, 2, 0, True), (3, 2, 0, 1, False)] * 2
    )


@pytest.mark.parametrize(("keep_repeats", "copies"), [(False, 2), (True, 3)])
def test_posting_deduplication_compares_text_across_files(
    spark, bank, keep_repeats, copies
):
    delivery_rows = make_delivery_rows(
        POSTING_EXTRACT,
        [POSTING_HEADER, "2018-01-02;1;2;1.0", "2018-01-02;1;2;1.00"],
        ["debet_amount;" + POSTING_HEADER, 'NULL;2018-01-02;"1";2;1.0'],
    )
    assert (
        loads.replace_postings(
            bank, make_df(spark, DELIVERY, delivery_rows), keep_repeats
        )
        == copies
    )
    assert to_multiset(bank.read(POSTING_EXTRACT)) == to_multiset(
        [(jan(2), 1, 2, 1, None)] * copies
    )


def test_overwrites_postings_only_if_a_file_is_accepted(spark, bank):
    invalid_file = [POSTING_HEADER, "2018-01-02;1;2;-1"]
    assert (
        loads.replace_postings(
            bank,
            make_df(spark, DELIVERY, make_delivery_rows(POSTING_EXTRACT, invalid_file)),
        )
        == 0
    )
    assert bank.read(POSTING_EXTRACT).count() == 5
    loads.replace_postings(
        bank,
        make_df(
            spark,
            DELIVERY,
            make_delivery_rows(POSTING_EXTRACT, invalid_file, [POSTING_HEADER]),
        ),
    )
    assert bank.read(POSTING_EXTRACT).count() == 0


def test_filters_out_rejected_posting_files_before_reparsing(spark, warehouse):
    delivery_rows = make_delivery_rows(
        POSTING_EXTRACT,
        [POSTING_HEADER, "2018-01-02;1;2;-1"],
        [POSTING_HEADER, "2018-01-02;1;2;1"],
    )
    with screening.accepted_files(
        warehouse, make_df(spark, DELIVERY, delivery_rows), POSTING_EXTRACT
    ) as accepted:
        assert (accepted.files, accepted.rows) == (1, 1)
        assert get_executed_plan(accepted.lines).index("AS fields") < get_executed_plan(
            accepted.lines
        ).index("LeftAnti")


def test_writes_audit_records_for_all_six_loads(spark, odd_dir):
    loaded_counts = dict.fromkeys((table.name for table in KEYED_LEDGER_TABLES), 0)
    for name, _, _, accepted_count, *_ in run_sql(odd_dir, EXTRACT_FILE_VERDICTS)[1]:
        loaded_counts[name] = loaded_counts.get(name, 0) + accepted_count
    loaded_counts["ft_posting_f"] = len(run_sql(odd_dir, LOAD_POSTINGS)[1])

    audit_records = queries.load_detail_layer(spark, odd_dir).collect()
    assert to_multiset(row[:-1] for row in audit_records) == to_multiset(
        [("truncate table", "ft_posting_f", "ds", "COMPLETED", None)]
        + [("upload data", name, "ds", "STARTED", None) for name in loaded_counts]
        + [
            ("upload data", name, "ds", "COMPLETED", f"{count} records")
            for name, count in loaded_counts.items()
        ]
    )
    timestamps = {(row.object_name, row.status): row.logged_at for row in audit_records}
    assert all(
        timestamps[name, "STARTED"] <= timestamps[name, "COMPLETED"]
        for name in loaded_counts
    )


def test_failed_table_load_does_not_block_other_tables(
    warehouse, tmp_path, monkeypatch
):
    (tmp_path / "md_currency_d.csv").write_text(
        "currency_rk;data_actual_date\n1;2018-01-01\n"
    )
    original_upsert = loads.upsert_files

    def upsert_or_fail_on_rates(warehouse, records, table, strict):
        if table is RATES:
            raise OSError("made-up failure")
        return original_upsert(warehouse, records, table, strict)

    monkeypatch.setattr(loads, "upsert_files", upsert_or_fail_on_rates)
    with pytest.raises(OSError, match="made-up"):
        loads.load_detail_layer(warehouse, str(tmp_path), [RATES, CURRENCIES])
    completed_df = (
        warehouse.read(AUDIT_LOG)
        .filter("status = 'COMPLETED'")
        .select("object_name", "value")
    )
    assert to_multiset(completed_df) == to_multiset([("md_currency_d", "1 records")])


def test_strict_load_preserves_postings_if_any_extract_file_is_invalid(bank, tmp_path):
    for file_index, amount in enumerate((1, -1)):
        (tmp_path / f"ft_posting_f_{file_index}.csv").write_text(
            f"{POSTING_HEADER}\n2018-01-02;1;2;{amount}\n"
        )
    with pytest.raises(ConstraintError, match="ft_posting_f is left as it was"):
        loads.load_detail_layer(bank, str(tmp_path), [POSTING_EXTRACT], strict=True)
    assert bank.read(POSTING_EXTRACT).count() == 5
    assert to_multiset(
        bank.findings("refused_files/ft_posting_f").select("file_no", "rule")
    ) == to_multiset([(2, "range")])
    assert bank.read(AUDIT_LOG).filter("status = 'COMPLETED'").isEmpty()


def test_setup_creates_each_table_once(spark, warehouse):
    warehouse.create(RATES, make_df(spark, RATES, [(jan(1), None, 1, 2)]))
    assert setup.set_up(warehouse) == [
        table for table in ALL_TABLES if table is not RATES
    ]
    assert setup.set_up(warehouse) == []
    assert warehouse.read(RATES).count() == 1
    assert all(warehouse.stored_schema(table) == table.schema for table in ALL_TABLES)


def test_setup_rejects_rows_that_violate_constraints(spark, warehouse, tmp_path):
    rows = [(jan(1), None, 1, 2), (jan(1), None, 1, 0), (None, None, 1, 2, "long")]
    with pytest.raises(ConstraintError) as exc_info:
        setup.set_up(
            warehouse, Dump(spark, write_dump(tmp_path / "dump", {RATES: rows}))
        )
    for violation in (
        "key: 2",
        "length code_iso_num: 1",
        "required data_actual_date: 1",
        "range reduced_cource: 1",
    ):
        assert violation in str(exc_info.value)
    assert not warehouse.exists(RATES)


def test_check_tables_detects_invalid_rows_that_bypassed_load_validation(
    spark, warehouse
):
    warehouse.append(
        RATES,
        make_df(
            spark,
            RATES,
            [(jan(1), None, 1, 2), (jan(1), None, 1, 0), (jan(2), None, 1, None)],
        ),
    )
    expected = [(RATES.name, "", "key", 2), (RATES.name, "reduced_cource", "range", 1)]
    assert to_multiset(setup.check_tables(warehouse)) == to_multiset(expected)
