"""Jobs that load delivered CSV files into warehouse tables.

Every load first validates its files with ``screening``; a rejected file does not block the others.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import localtimestamp

from bankmart.functions.money import multiply_by_count, total
from bankmart.jobs.screening import accepted_files
from bankmart.operators.extracts import typed_column_exprs
from bankmart.operators.merge import upsert
from bankmart.operators.ordering import count_copies
from bankmart.operators.sizes import aggregation_settings_scope
from bankmart.plans.runs import diff_postings_by_day
from bankmart.session import run_concurrently
from bankmart.sources import audit
from bankmart.sources.deliveries import read_delivery
from bankmart.sources.scratch import scratch_scope
from bankmart.sources.warehouse import Warehouse
from bankmart.tables import (
    LEDGER_EXTRACTS,
    LEDGER_FILE,
    POSTING_EXTRACT,
    POSTINGS,
    RELOADS,
    TURNOVER,
    Table,
)

# Postings are deduplicated across all files at once, so per-file deduplication is unnecessary.
_POSTING_LINES = replace(
    POSTING_EXTRACT, file_format=replace(LEDGER_FILE, drop_repeats=False)
)


def upsert_rows(
    warehouse: Warehouse,
    table: Table,
    changes: DataFrame,
    sequence: str | None = None,
    update_mask_col: str | None = None,
) -> None:
    """Upsert ``changes`` into a keyed table, rewriting only the affected date partitions and buckets."""
    if warehouse.levels(table) and warehouse.exists(table):
        affected_df = warehouse.around(table, changes).rows
        warehouse.rewrite_partitions(
            table, upsert(affected_df, changes, table.key, sequence, update_mask_col)
        )
    else:
        warehouse.replace(
            table,
            upsert(
                warehouse.read(table), changes, table.key, sequence, update_mask_col
            ),
        )


def upsert_files(
    warehouse: Warehouse, records: DataFrame, table: Table, strict: bool = False
) -> int:
    """Upsert the accepted files into a keyed table in file order, in one pass, and return the applied line count.

    Duplicate lines count once. Columns missing from a file keep their stored values. No rows are deleted.
    """
    with accepted_files(warehouse, records, table, strict=strict) as accepted:
        if accepted.rows:
            upsert_rows(
                warehouse,
                table,
                accepted.lines.select("file_no", "carried", "value.*"),
                "file_no",
                "carried",
            )
        else:
            warehouse.create(table)
        return accepted.rows


def append_files(
    warehouse: Warehouse, records: DataFrame, table: Table, chosen: Column | None = None
) -> int:
    """Append the lines of the accepted files, optionally filtered by ``chosen``, and return the row count.

    Not idempotent: a rerun appends the same rows again.
    """
    with accepted_files(warehouse, records, table, chosen) as accepted:
        return warehouse.append(table, accepted.lines.select("value.*"))


def replace_postings(
    warehouse: Warehouse,
    records: DataFrame,
    keep_repeats: bool = False,
    strict: bool = False,
) -> int:
    """Overwrite all postings if at least one file is accepted, and return the loaded row count.

    Lines are deduplicated within and across files unless ``keep_repeats`` is set. Raw text is compared before
    casting, so 1.0 and 1.00 remain separate postings. If a turnover mart exists and could become stale, or
    ``reload_postings`` has been used, the changed dates are logged in ``RELOADS`` before the overwrite.
    """
    with accepted_files(warehouse, records, _POSTING_LINES, strict=strict) as accepted:
        if not accepted.files:
            warehouse.create(POSTINGS)
            return 0
        raw_df = accepted.lines.select("texts")
        source_df = raw_df if keep_repeats else raw_df.distinct()
        postings_df = source_df.selectExpr(
            *typed_column_exprs(POSTING_EXTRACT),
            "CAST(NULL AS TIMESTAMP_NTZ) AS received_at",
        )
        if not warehouse.exists(TURNOVER) and not warehouse.exists(RELOADS):
            return warehouse.refill(POSTINGS, postings_df)
        with scratch_scope(warehouse.spark) as scratch:
            postings_df = scratch.store(postings_df)
            changes = diff_postings_by_day(warehouse.read(POSTINGS), postings_df)
            warehouse.append(
                RELOADS, changes.withColumn("reloaded_at", localtimestamp())
            )
            return warehouse.refill(POSTINGS, postings_df)


def reload_postings(
    warehouse: Warehouse,
    location: str,
    keep_repeats: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the postings with the files at ``location``, and list the booking dates that changed.

    The dates are also logged for use by ``marts.stale_days`` and ``marts.restate``.
    """
    warehouse.create(RELOADS)
    previous_reloads_df = warehouse.read(RELOADS)
    load_detail_layer(warehouse, location, [POSTING_EXTRACT], keep_repeats, strict)
    return warehouse.read(RELOADS).subtract(previous_reloads_df).drop("reloaded_at")


def collapsed_postings(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Report the line counts and amounts that ``replace_postings`` would drop as duplicates, per day and account pair.

    Two legitimate postings can have identical text, so the sender should confirm these duplicates.
    """
    with accepted_files(warehouse, records, _POSTING_LINES) as accepted:
        duplicates_df = count_copies(accepted.lines.select("texts")).filter(
            "copies > 1"
        )
        dropped_df = duplicates_df.selectExpr(
            *typed_column_exprs(POSTING_EXTRACT), "copies - 1 AS lines"
        )
        amount_aggs = [
            total(multiply_by_count(name, "lines")).alias(name)
            for name in ("credit_amount", "debet_amount")
        ]
        grouped = dropped_df.groupBy(
            "oper_date", "credit_account_rk", "debet_account_rk"
        )
        return warehouse.note(
            "collapsed_postings",
            grouped.agg(F.sum("lines").alias("dropped_lines"), *amount_aggs),
        ).rows


def load_detail_layer(
    warehouse: Warehouse,
    location: str,
    tables: Sequence[Table] = LEDGER_EXTRACTS,
    keep_repeats: bool = False,
    strict: bool = False,
) -> dict[str, int]:
    """Load the ledger files at ``location``, log each table's load, and return the loaded row count per table.

    Tables load concurrently, and a failure in one does not stop the others. Use ``keep_repeats`` for
    sources whose identical posting lines are separate postings. With ``strict``, one invalid file causes
    all files for that table to be rejected and the job to fail.
    """
    if not set(tables) <= set(LEDGER_EXTRACTS):
        raise ValueError("only the six ledger tables belong to the detail layer")
    with scratch_scope(warehouse.spark):
        records = read_delivery(warehouse.spark, location, tables)
        return load_ledger_records(warehouse, records, tables, keep_repeats, strict)


def load_ledger_records(
    warehouse: Warehouse,
    records: DataFrame,
    tables: Sequence[Table] = LEDGER_EXTRACTS,
    keep_repeats: bool = False,
    strict: bool = False,
) -> dict[str, int]:
    """Load the ledger tables from a delivery that has already been read. See ``load_detail_layer``."""

    def load_table(table: Table) -> int:
        audit_entries = []
        if table.key:
            row_count = upsert_files(warehouse, records, table, strict)
        else:
            row_count = replace_postings(warehouse, records, keep_repeats, strict)
            audit_entries.append(
                audit.make_entry(audit.TRUNCATE, table, audit.COMPLETED)
            )
        audit.write_entries(
            warehouse,
            *audit_entries,
            audit.make_entry(
                audit.UPLOAD, table, audit.COMPLETED, f"{row_count} records"
            ),
        )
        return row_count

    audit.write_entries(
        warehouse,
        *(audit.make_entry(audit.UPLOAD, table, audit.STARTED) for table in tables),
    )
    with aggregation_settings_scope(records):
        counts = run_concurrently(
            warehouse.spark, *(partial(load_table, table) for table in tables)
        )
    return {table.name: count for table, count in zip(tables, counts)}
