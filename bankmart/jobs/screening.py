"""Validation of delivered files before loading.

Each file's validation result and counts are saved under ``findings/file_verdicts/<table>``. A file with any
violation is rejected entirely and its violations are saved under ``findings/refused_files/<table>``.
``records`` comes from ``sources.deliveries.read_delivery``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from bankmart.errors import ConstraintError
from bankmart.functions.money import zero_if_null
from bankmart.operators.extracts import (
    attach_header_layouts,
    filter_selected_lines,
    parse_lines_with_layouts,
    parse_lines,
    summarize_file_validation,
    find_violations,
)
from bankmart.operators.joins import skew_lookup_join
from bankmart.operators.merge import union_all
from bankmart.session import alongside, run_concurrently
from bankmart.sources.scratch import ScratchFolder, materialize
from bankmart.sources.warehouse import Warehouse
from bankmart.tables import Table


class AcceptedFiles(NamedTuple):
    """Parsed data ``lines`` from valid files, with counts of ``files`` and of ``rows`` after per-file deduplication."""

    lines: DataFrame
    files: int
    rows: int


def find_validation_errors(records: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Return all violations in the files for ``tables`` without loading them."""

    def validate_table(table: Table) -> DataFrame:
        lines = parse_lines(records, table)
        return find_violations(materialize(lines) if table.key else lines, table)

    return union_all(
        run_concurrently(
            records.sparkSession, *(partial(validate_table, table) for table in tables)
        )
    )


@contextmanager
def accepted_files(
    warehouse: Warehouse,
    records: DataFrame,
    table: Table,
    chosen: Column | None = None,
    strict: bool = False,
) -> Iterator[AcceptedFiles]:
    """Yield the files that pass validation. Their lines are readable until the context exits.

    A single aggregation validates all files. Violations are then listed for the rejected files only, while
    the ``with`` block runs. Lines that do not match ``chosen``, if given, are skipped and only their structure
    is checked. With ``strict``, any rejected file raises ConstraintError instead.
    """

    def parse_and_filter(records_with_layouts: DataFrame) -> DataFrame:
        lines = parse_lines_with_layouts(records_with_layouts, table)
        return lines if chosen is None else filter_selected_lines(lines, chosen)

    def ensure_parsed(df: DataFrame) -> DataFrame:
        return df if table.key else parse_and_filter(df)

    def report_violations() -> None:
        violations = find_violations(
            ensure_parsed(
                skew_lookup_join(delivery_df, rejected_files, ["file_no"], "semi")
            ),
            table,
        )
        warehouse.report(f"refused_files/{table.name}", violations)

    with ScratchFolder(warehouse.spark) as scratch:
        # Materialize keyed tables, as key checks scan them repeatedly. Keyless tables are large and cheaper to reparse.
        records_with_layouts = attach_header_layouts(records, table)
        delivery_df = (
            scratch.store(parse_and_filter(records_with_layouts))
            if table.key
            else records_with_layouts
        )
        metrics = {
            "files": count_if("accepted"),
            "rows": zero_if_null(F.sum("rows_kept")),
        }
        summary = warehouse.note(
            f"file_verdicts/{table.name}",
            summarize_file_validation(ensure_parsed(delivery_df), table),
            **metrics,
        )
        if summary.measures["files"] == summary.size:
            yield AcceptedFiles(
                ensure_parsed(delivery_df.filter("is_data")), **summary.measures
            )
        else:
            rejected_files = summary.rows.filter("NOT accepted").select("file_no")
            with alongside(warehouse.spark, report_violations):
                if strict:
                    raise ConstraintError(
                        f"{table} is left as it was, because some of its files have faults"
                    )
                valid_df = skew_lookup_join(
                    delivery_df.filter("is_data"), rejected_files, ["file_no"], "anti"
                )
                yield AcceptedFiles(ensure_parsed(valid_df), **summary.measures)
