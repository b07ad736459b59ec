"""The append-only audit log, ``logs.data_logs``, which records run history for monitoring and restarts."""

from __future__ import annotations

import threading
import time
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from bankmart.sources.warehouse import Warehouse
from bankmart.tables import AUDIT_LOG, BALANCES, F101, TURNOVER, Table

# Audit log statuses, event types and value prefixes.
STARTED = "STARTED"
COMPLETED = "COMPLETED"
UPLOAD = "upload data"
TRUNCATE = "truncate table"
CALL = "CALL PROCEDURE"
DELETE = "DELETE FROM TABLE"
INSERT = "INSERT INTO TABLE"
TARGET_DATE = "target date: "
TARGET_PERIOD = "target period: "

_id_lock = threading.Lock()


class AuditEntry(NamedTuple):
    event: str
    object_name: str
    schema_name: str
    status: str
    value: str | None = None


class Procedure(NamedTuple):
    """A mart job's audit log name and target table."""

    layer: str
    name: str
    target: Table


FILL_TURNOVER = Procedure("ds", "fill_account_turnover_f", TURNOVER)
FILL_BALANCES = Procedure("ds", "fill_account_balance_f", BALANCES)
FILL_F101 = Procedure("dm", "fill_f101_round_f", F101)


def make_entry(
    event: str, subject: Table | Procedure, status: str, value: str | None = None
) -> AuditEntry:
    return AuditEntry(event, subject.name, subject.layer, status, value)


def write_entries(warehouse: Warehouse, *entries: AuditEntry) -> None:
    """Append entries in a single write, with the current timestamp in the session time zone.

    IDs come from the nanosecond clock, so they increase without a shared sequence or a scan of the log.
    """
    if not entries:
        return
    with _id_lock:
        (now,) = warehouse.spark.sql("VALUES (localtimestamp())").first()
        entries_with_ids = enumerate(entries, start=time.time_ns())
    warehouse.append_few(
        AUDIT_LOG,
        (
            {"id": entry_id, "datetime": now, **entry._asdict()}
            for entry_id, entry in entries_with_ids
        ),
    )


@contextmanager
def audited_run(
    warehouse: Warehouse, procedure: Procedure, targets: Collection[str]
) -> Iterator[None]:
    """Log the start of a mart job and, on success, start and completion entries for each target date or period.

    All targets are computed together, so the first target's entries span the run and the rest are logged
    when it ends. Logging consecutive starts up front would make them look like unfinished runs.
    """
    table, targets = procedure.target, sorted(targets)
    start_events = [(CALL, procedure, STARTED), (INSERT, table, STARTED)]
    end_events = [
        (DELETE, table, COMPLETED),
        (INSERT, table, COMPLETED),
        (CALL, procedure, COMPLETED),
    ]
    entries = [
        make_entry(*event, target)
        for target in targets
        for event in start_events + end_events
    ]
    write_entries(warehouse, *entries[: len(start_events)])
    yield
    write_entries(warehouse, *entries[len(start_events) :])
