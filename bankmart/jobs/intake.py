"""Ingestion of an entire delivery folder in a single call."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from bankmart.jobs.loads import append_files, load_ledger_records
from bankmart.jobs.loans import build_start_date_filter
from bankmart.jobs.reports import merge_corrections
from bankmart.session import run_concurrently
from bankmart.sources.deliveries import read_delivery
from bankmart.sources.scratch import scratch_scope
from bankmart.sources.warehouse import Warehouse
from bankmart.tables import ALL_EXTRACTS, DEALS, F101_COPY, PRODUCTS


def load_folder(
    warehouse: Warehouse, location: str, start_dates: Sequence[date]
) -> dict[str, int]:
    """Load the ledger, deal, product and report files at ``location``, and return the loaded row count per table.

    Each table uses the same logic as its standalone job. An invalid file is rejected entirely while the others
    load, and files for unknown tables are ignored. Deals and products are appended, so run this once per delivery.
    """
    with scratch_scope(warehouse.spark):
        records = read_delivery(warehouse.spark, location, ALL_EXTRACTS)
        ledger_counts, deal_count, product_count, correction_count = run_concurrently(
            warehouse.spark,
            partial(load_ledger_records, warehouse, records),
            partial(append_files, warehouse, records, DEALS),
            partial(
                append_files,
                warehouse,
                records,
                PRODUCTS,
                build_start_date_filter(start_dates),
            ),
            partial(merge_corrections, warehouse, records),
        )
    return ledger_counts | {
        DEALS.name: deal_count,
        PRODUCTS.name: product_count,
        F101_COPY.name: correction_count,
    }
