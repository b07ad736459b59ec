from __future__ import annotations

import csv
from pathlib import Path

import pytest

from bankmart import cli
from bankmart.jobs.reports import read_exported_f101
from bankmart.queries.index import all_queries
from bankmart.tables import POSTINGS
from tests import small_bank
from tests.helpers import to_multiset


def write_extracts(folder: Path) -> str:
    folder.mkdir()
    for table, rows in small_bank.ROWS.items():
        columns = table.columns[:-1] if table is POSTINGS else table.columns
        with (folder / f"{table.name}.csv").open("w", newline="") as file:
            writer = csv.DictWriter(file, columns, delimiter=";")
            writer.writeheader()
            writer.writerows(
                row if isinstance(row, dict) else dict(zip(columns, row))
                for row in [rows[0], *rows]
            )
    return str(folder)


def test_close_month_loads_csv_files_and_results_are_queryable(spark, tmp_path, capsys):
    def run_cli(*arguments: str) -> str:
        assert cli.main(["--warehouse", str(tmp_path / "warehouse"), *arguments]) == 0
        return capsys.readouterr().out.strip()

    input_dir = write_extracts(tmp_path / "incoming")
    for _ in range(2):
        report_path = run_cli(
            "close-month", input_dir, "2018-02-01", str(tmp_path / "out")
        )
        assert to_multiset(read_exported_f101(spark, report_path)) == to_multiset(
            small_bank.EXPECTED_REPORT
        )

    assert "2275.00000000" in run_cli(
        "sql", "SELECT sum(balance_in_total) FROM dm_f101_round_f"
    )
    assert "1635.00000000" in run_cli(
        "sql", "SELECT max(balance_out_total) FROM dm.dm_f101_round_f"
    )
    assert "true" in run_cli("findings", "file_verdicts/md_account_d")
    assert run_cli("turnover", "--period", "2018-01-15", "--open-ended-rates") == "2"
    run_cli(
        "--output", str(tmp_path / "omitted"), "query", "f101_omitted_ledger_accounts"
    )
    assert to_multiset(spark.read.parquet(str(tmp_path / "omitted"))) == to_multiset(
        [("40817", 0, 1, 1, 1)]
    )


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and query.__doc__.splitlines()[0] in help_text
        for name, query in all_queries().items()
    )


def test_missing_input_exits_with_status_1(spark, tmp_path, caplog):
    assert (
        cli.main(
            [
                "--warehouse",
                str(tmp_path),
                "append-deals",
                str(tmp_path / "nowhere.csv"),
            ]
        )
        == 1
    )
    assert "does not exist" in caplog.text


@pytest.mark.parametrize(
    "arguments",
    [
        ["balances", "2018-01-31:2018-01-01"],
        ["report", "soon"],
        ["append-deals"],
        ["query", "unknown"],
    ],
)
def test_invalid_arguments_exit_with_status_2(tmp_path, arguments):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["--warehouse", str(tmp_path), *arguments])
