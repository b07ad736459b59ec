from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from bankmart.errors import ConstraintError
from bankmart.jobs import close, reports
from bankmart.periods import Period
from bankmart.session import settings_for
from bankmart.sources.warehouse import Warehouse
from bankmart.tables import BALANCES, CHART, F101, F101_COPY, POSTINGS
from tests import small_bank
from tests.helpers import to_multiset, make_df, jan
from tests.small_bank import JANUARY, REPORT_DATE

HEADER = ";".join(F101.columns)
EDGE_CASE_ROWS = [
    (jan(1), jan(31), "", 'a;"b', None, 0, "-0.01", "0.00000001"),
    (jan(1), jan(31), " ", "x\r\ny", "П", "-999999999999999.99999999"),
    (date(2018, 2, 1), date(2018, 2, 28), None, "NULL"),
]


@pytest.mark.parametrize(
    ("report_date", "period"),
    [
        (date(2018, 2, 1), "2018-01-01 - 2018-01-31"),
        (date(2018, 3, 31), "2018-02-28 - 2018-03-30"),
        (date(2020, 3, 30), "2020-02-29 - 2020-03-29"),
        (date(2018, 1, 15), "2017-12-15 - 2018-01-14"),
    ],
)
def test_derives_period_from_report_date(report_date, period):
    assert str(Period.reported_on(report_date)) == period


def test_trial_balance_overwrites_only_target_period(spark, bank):
    other_periods = make_df(
        spark, F101, [(jan(1), jan(30), None, "11111"), EDGE_CASE_ROWS[2]]
    )
    bank.create(F101, other_periods.union(make_df(spark, F101, EDGE_CASE_ROWS[:1])))
    close.rebuild(bank, JANUARY, [REPORT_DATE])
    assert to_multiset(bank.read(F101)) == to_multiset(
        small_bank.EXPECTED_REPORT
    ) + to_multiset(other_periods)


def test_duplicate_chart_account_is_reported_and_rejected_in_strict_mode(spark, bank):
    close.rebuild(bank, JANUARY, [REPORT_DATE])
    bank.append(
        CHART,
        make_df(
            spark,
            CHART,
            [{"ledger_account": 30102, "chapter": "Б", "start_date": date(2030, 1, 1)}],
        ),
    )
    assert to_multiset(reports.fill_f101_strictly(bank, [REPORT_DATE])) == to_multiset(
        [(jan(1), jan(31), 3, 1, 3)]
    )
    assert to_multiset(bank.read(F101)) == to_multiset(small_bank.EXPECTED_REPORT)

    reports.fill_f101(bank, [REPORT_DATE])
    assert bank.read(F101).filter("ledger_account = '30102'").first().chapter == "Б"
    assert to_multiset(
        bank.findings(f"clashing_keys/{F101.name}").select("ledger_account")
    ) == to_multiset([("30102",)] * 2)


def test_rebuild_export_and_import_support_non_local_filesystem(spark, bank, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.bank.link./shared", tmp_path.as_uri()
    )
    remote_warehouse = Warehouse(spark, "viewfs://bank/shared/warehouse", bank.base)
    close.rebuild(remote_warehouse, JANUARY, [REPORT_DATE])
    for _ in range(2):
        reports.import_f101(
            remote_warehouse,
            reports.export_f101(remote_warehouse, "viewfs://bank/shared/out"),
        )
    assert to_multiset(remote_warehouse.read(F101_COPY)) == to_multiset(
        small_bank.EXPECTED_REPORT
    )


def test_failed_stage_skips_downstream_stages(spark, bank):
    bank.append(POSTINGS, make_df(spark, POSTINGS, [(jan(9), 2, 1, "9" * 15, 1)]))
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        close.rebuild(bank, JANUARY, [REPORT_DATE])
    assert bank.read(BALANCES, JANUARY.days()).isEmpty()
    assert not bank.exists(F101)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_export_writes_single_sorted_file_that_round_trips(
    spark, warehouse, tmp_path, ansi
):
    warehouse.create(F101, make_df(spark, F101, EDGE_CASE_ROWS))
    with settings_for(spark, {"spark.sql.ansi.enabled": ansi}):
        path = reports.export_f101(warehouse, str(tmp_path / "out"))
    assert [file.name for file in (tmp_path / "out").iterdir()] == [
        "dm_f101_round_f.csv"
    ]
    assert Path(path).read_bytes().decode() == (
        f"{HEADER}\n"
        "2018-02-01;2018-02-28;;NULL;;;;;;;;;;;;;\n"
        '2018-01-01;2018-01-31;"";"a;""b";;0.00000000;-0.01000000;0.00000001;;;;;;;;;\n'
        '2018-01-01;2018-01-31; ;"x\r\ny";П;-999999999999999.99999999;;;;;;;;;;;\n'
    )
    assert to_multiset(reports.read_exported_f101(spark, path)) == to_multiset(
        warehouse.read(F101)
    )


def test_dated_export_overwrites_file_and_always_writes_header(
    spark, warehouse, tmp_path
):
    warehouse.create(F101, make_df(spark, F101, EDGE_CASE_ROWS))
    path = Path(reports.export_f101(warehouse, str(tmp_path), "2018-03-01"))
    assert (path.name, len(path.read_text().splitlines())) == (
        "dm_f101_round_f_2018-03-01.csv",
        2,
    )
    warehouse.replace(F101, make_df(spark, F101))
    reports.export_f101(warehouse, str(tmp_path), "2018-03-01")
    assert path.read_text() == HEADER + "\n"


@pytest.mark.parametrize(
    "text", ["", "2018-2-1", "01.02.2018", "2018-02-30", "20180201"]
)
def test_export_rejects_malformed_report_date(warehouse, tmp_path, text):
    with pytest.raises(ValueError):
        reports.export_f101(warehouse, str(tmp_path), text)


def test_importing_edited_export_updates_only_report_copy(spark, warehouse, tmp_path):
    warehouse.create(F101, make_df(spark, F101, small_bank.EXPECTED_REPORT))
    path = Path(reports.export_f101(warehouse, str(tmp_path / "out")))
    header, first_row, *_ = path.read_text().splitlines()
    path.write_text(f"{header}\n{first_row.replace('1635.00000000', '')}\n")
    for _ in range(2):
        assert reports.import_f101(warehouse, str(path)) == 1
        assert to_multiset(warehouse.read(F101_COPY)) == to_multiset(
            [
                (*small_bank.EXPECTED_REPORT[0][:-1], None),
                *small_bank.EXPECTED_REPORT[1:],
            ]
        )
    assert to_multiset(warehouse.read(F101)) == to_multiset(small_bank.EXPECTED_REPORT)


def test_import_fails_when_report_copy_has_duplicate_keys(spark, warehouse, tmp_path):
    warehouse.create(
        F101_COPY, make_df(spark, F101, small_bank.EXPECTED_REPORT[:1] * 2)
    )
    (tmp_path / "fix.csv").write_text(HEADER)
    with pytest.raises(ConstraintError, match="key: 2 rows"):
        reports.import_f101(warehouse, str(tmp_path / "fix.csv"))
