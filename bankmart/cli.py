"""Command-line interface with one subcommand per job, for scheduled or manual runs.

The exit status is 0 on success, 1 if a job rejects its input, and 2 for a usage error.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from bankmart import tables
from bankmart.errors import BankmartError
from bankmart.jobs import (
    close,
    diagnosis,
    intake,
    learning,
    loads,
    loans,
    marts,
    reports,
    restatement,
    screening,
    setup,
    upkeep,
)
from bankmart.jobs.marts import CalculationRules
from bankmart.periods import Period, parse_date
from bankmart.queries.index import all_queries
from bankmart.session import get_session
from bankmart.sources.deliveries import read_delivery
from bankmart.sources.warehouse import Dump, Warehouse
from bankmart.streaming import accounts, monitors
from bankmart.streaming.feeds import read_parquet_stream
from bankmart.streaming.loans import (
    MATCHES,
    SEEN_DEALS,
    SEEN_HOLIDAYS,
    match_deals_and_holidays,
)
from bankmart.streaming.postings import (
    DISTINCT_POSTINGS,
    POSITIONS,
    maintain_turnover,
    store_without_copies,
    track_positions,
)
from bankmart.streaming.sinks import await_stream, read_batches, read_latest

log = logging.getLogger("bankmart")

MAX_DISPLAY_ROWS = 50
# Approximate micro-batch size when a stream processes a backlog.
BATCH_MB = 16_384

STREAMING_TABLES = (
    POSITIONS,
    DISTINCT_POSTINGS,
    monitors.ARRIVALS,
    monitors.SESSIONS,
    monitors.ALERTS,
    accounts.DELIVERED_ACCOUNTS,
    SEEN_DEALS,
    SEEN_HOLIDAYS,
    MATCHES,
)


def period(text: str) -> Period:
    first, _, last = text.partition(":")
    return Period(parse_date(first), parse_date(last or first))


def _make_table_arg_type(
    choices: Sequence[tables.Table],
) -> Callable[[str], tables.Table]:
    tables_by_name = {table.name: table for table in choices}

    def parse_table(name: str) -> tables.Table:
        if name not in tables_by_name:
            raise argparse.ArgumentTypeError(f"choose from {', '.join(tables_by_name)}")
        return tables_by_name[name]

    return parse_table


# argparse settings for each job parameter. Parameters with a default become --options.
# Keys prefixed with a command name apply only to that command.
ARGUMENTS = {
    "location": {
        "help": "a folder of CSV files, one CSV file, or a Parquet table of CSV records"
    },
    "period": {"type": period, "help": "a day, or FIRST:LAST"},
    "day": {"type": parse_date},
    "opening_day": {
        "type": parse_date,
        "help": "the day of the snapshot to start from",
    },
    "report_date": {"type": parse_date, "help": "the day after the reported month"},
    "report_dates": {
        "type": parse_date,
        "nargs": "+",
        "help": "each the day after a reported month",
    },
    "start_dates": {
        "type": parse_date,
        "nargs": "+",
        "help": "the product version dates to load",
    },
    "version_date": {"type": parse_date},
    "version_dates": {
        "type": parse_date,
        "nargs": "+",
        "help": "compare only these version dates",
    },
    "test_from": {
        "type": parse_date,
        "help": "rows from this day on are only scored, and measure the model",
    },
    "cut_off": {
        "type": datetime.fromisoformat,
        "help": "leave out postings received from this time on",
    },
    "closed_at": {
        "type": datetime.fromisoformat,
        "help": "the cut-off of the earlier close",
    },
    "folder": {"help": "where to put the report file"},
    "tables": {
        "type": _make_table_arg_type(tables.LEDGER_EXTRACTS),
        "nargs": "+",
        "help": "load only these tables",
    },
    "deduplicate table": {
        "type": _make_table_arg_type(
            [tables.DEALS, tables.HOLIDAYS, tables.PRODUCTS, tables.STAGED_PRODUCTS]
        )
    },
    "duplicates table": {"type": _make_table_arg_type(list(diagnosis.ENTITY_KEYS))},
    "check-report table": {
        "type": _make_table_arg_type([tables.F101, tables.F101_COPY])
    },
    "compact table": {
        "type": _make_table_arg_type([*tables.ALL_TABLES, *STREAMING_TABLES])
    },
    "live table": {"type": _make_table_arg_type(STREAMING_TABLES)},
    "keys": {"nargs": "+", "help": "the columns that identify a row"},
    "keep_repeats": {
        "action": "store_true",
        "help": "load equal posting lines as separate postings",
    },
    "strict": {
        "action": "store_true",
        "help": "fail if any file is refused, instead of going on without it",
    },
    "inbox": {
        "help": "a folder into which md_account_d_<number>.csv files keep arriving"
    },
    "dump": {"help": "a folder of <table>.parquet files to take over"},
    "feed": {"help": "a folder into which Parquet files keep arriving"},
    "holiday_feed": {"help": "the same, for holidays"},
    "every": {
        "help": "keep running with this pause between batches, such as '1 minute'"
    },
    "name": {
        "choices": all_queries(),
        "metavar": "name",
        "help": "one of the queries below",
    },
    "statement": {"help": "Spark SQL, naming tables with or without their layer"},
    "prefix": {
        "help": "put before each layer's name, to tell several warehouses apart in one catalog"
    },
    "subject": {"help": "a folder under findings/, such as refused_files/ft_posting_f"},
    "batch_mb": {
        "type": int,
        "help": "the megabytes of feed files to take into one batch",
    },
    "buckets": {
        "type": int,
        "help": "for a new warehouse: hash buckets of the tables that streams change",
    },
}


def set_up(
    warehouse: Warehouse, dump: str | None = None, buckets: int | None = None
) -> DataFrame:
    """Create any missing tables and list all tables with their sizes."""
    if buckets is not None:
        warehouse.use_buckets(buckets)
    setup.set_up(warehouse, Dump(warehouse.spark, dump) if dump else None)
    return setup.get_table_stats(warehouse)


def check_files(warehouse: Warehouse, location: str) -> DataFrame:
    """List all validation errors in a delivery folder without loading any data."""
    return screening.find_validation_errors(
        read_delivery(warehouse.spark, location, tables.ALL_EXTRACTS),
        tables.ALL_EXTRACTS,
    )


def run_query(warehouse: Warehouse, name: str) -> DataFrame:
    """Run a predefined read-only query on the warehouse, or on a dump passed as the warehouse root."""
    return all_queries()[name](warehouse.spark, warehouse.root)


def run_sql(warehouse: Warehouse, statement: str, prefix: str = "") -> DataFrame:
    """Run a SELECT statement on the stored tables."""
    if any(f"{table.layer}." in statement.lower() for table in tables.ALL_TABLES):
        setup.register_tables(warehouse, prefix)
    setup.register_views(warehouse)
    return warehouse.spark.sql(statement)


def read_live(warehouse: Warehouse, table: tables.Table) -> DataFrame:
    """Show the current rows of a streaming sink table."""
    return (
        read_latest(warehouse, table) if table.key else read_batches(warehouse, table)
    )


def _feed(
    warehouse: Warehouse,
    folder: str,
    batch_mb: int,
    table: tables.Table = tables.POSTINGS,
) -> DataFrame:
    return read_parquet_stream(warehouse.spark, folder, table.schema, batch_mb << 20)


def stream_turnover(
    warehouse: Warehouse, feed: str, every: str | None = None, batch_mb: int = BATCH_MB
) -> None:
    """Incrementally update the turnover mart from a posting feed."""
    await_stream(maintain_turnover(warehouse, _feed(warehouse, feed, batch_mb), every))


def stream_positions(
    warehouse: Warehouse,
    feed: str,
    opening_day: date,
    every: str | None = None,
    batch_mb: int = BATCH_MB,
) -> None:
    """Publish live account positions from a posting feed."""
    await_stream(
        track_positions(warehouse, _feed(warehouse, feed, batch_mb), opening_day, every)
    )


def stream_distinct_postings(
    warehouse: Warehouse, feed: str, every: str | None = None, batch_mb: int = BATCH_MB
) -> None:
    """Ingest a posting feed, deduplicating redelivered postings."""
    await_stream(
        store_without_copies(warehouse, _feed(warehouse, feed, batch_mb), every)
    )


def stream_arrivals(
    warehouse: Warehouse, feed: str, every: str | None = None, batch_mb: int = BATCH_MB
) -> None:
    """Monitor a posting feed's volume and lateness."""
    await_stream(
        monitors.monitor_arrivals(warehouse, _feed(warehouse, feed, batch_mb), every)
    )


def stream_bursts(
    warehouse: Warehouse, feed: str, every: str | None = None, batch_mb: int = BATCH_MB
) -> DataFrame:
    """Detect and record debit bursts in a posting feed."""
    await_stream(
        monitors.watch_debit_bursts(
            warehouse, _feed(warehouse, feed, batch_mb), every=every
        )
    )
    return monitors.read_debit_bursts(warehouse)


def stream_accounts(
    warehouse: Warehouse, feed: str, every: str | None = None, batch_mb: int = BATCH_MB
) -> None:
    """Upsert account files from a feed of CSV records."""
    await_stream(
        accounts.upsert_arriving_accounts(
            warehouse, _feed(warehouse, feed, batch_mb, tables.DELIVERY), every
        )
    )


def stream_account_files(
    warehouse: Warehouse, inbox: str, every: str | None = None
) -> None:
    """Upsert account CSV files as they arrive in a folder."""
    await_stream(accounts.upsert_arriving_files(warehouse, inbox, every))


def stream_loan_matches(
    warehouse: Warehouse,
    feed: str,
    holiday_feed: str,
    every: str | None = None,
    batch_mb: int = BATCH_MB,
) -> None:
    """Join a deal feed with a payment holiday feed."""
    deals = _feed(warehouse, feed, batch_mb, tables.DEALS)
    holidays = _feed(warehouse, holiday_feed, batch_mb, tables.HOLIDAYS)
    await_stream(match_deals_and_holidays(warehouse, deals, holidays, every))


COMMANDS = {
    "setup": set_up,
    "check-files": check_files,
    "check-tables": setup.check_tables,
    "load": loads.load_detail_layer,
    "load-folder": intake.load_folder,
    "reload-postings": loads.reload_postings,
    "turnover": marts.fill_turnover,
    "strict-turnover": marts.fill_turnover_strictly,
    "seed-balances": marts.seed_balances,
    "balances": marts.fill_balances,
    "roll-forward": marts.roll_forward,
    "backfill": close.rebuild,
    "resume": marts.resume,
    "stale-days": marts.stale_days,
    "restate": marts.restate,
    "restate-corrections": restatement.restate_corrections,
    "report": reports.fill_f101,
    "strict-report": reports.fill_f101_strictly,
    "export-report": reports.export_f101,
    "import-report": reports.import_f101,
    "check-report": reports.check_f101,
    "close-month": close.close_month,
    "append-deals": loans.append_deals,
    "append-products": loans.append_product_versions,
    "stage-products": loans.stage_products,
    "deduplicate": loans.deduplicate,
    "loan-mart": loans.rebuild_mart,
    "repair-loans": loans.repair,
    "profile-loans": diagnosis.profile_loans,
    "duplicates": diagnosis.stored_duplicates,
    "compare-products": diagnosis.compare_products,
    "audit-loan-mart": diagnosis.audit_loan_mart,
    "reconcile-loans": diagnosis.reconcile_delivery,
    "score-holiday-uptake": learning.score_holiday_uptake,
    "score-early-finish": learning.score_early_finish,
    "forecast-volume": learning.forecast_volume,
    "segment-accounts": learning.segment_accounts,
    "stream-turnover": stream_turnover,
    "stream-positions": stream_positions,
    "stream-distinct-postings": stream_distinct_postings,
    "stream-arrivals": stream_arrivals,
    "stream-bursts": stream_bursts,
    "stream-accounts": stream_accounts,
    "stream-account-files": stream_account_files,
    "stream-loan-matches": stream_loan_matches,
    "query": run_query,
    "sql": run_sql,
    "register": setup.register_tables,
    "findings": Warehouse.findings,
    "live": read_live,
    "compact": upkeep.compact,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="bankmart", description=__doc__)
    parser.add_argument(
        "--warehouse", required=True, help="the warehouse's root folder"
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; by default that of spark-submit",
    )
    parser.add_argument(
        "--output",
        help=f"a new Parquet folder for resulting rows; otherwise {MAX_DISPLAY_ROWS} are shown",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            epilog=_format_query_list() if job is run_query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, name, parameter)
    return parser


def _format_query_list() -> str:
    return "\n".join(
        f"{name}\n    {inspect.getdoc(query).splitlines()[0]}"
        for name, query in all_queries().items()
    )


def _add_parameter(
    parser: argparse.ArgumentParser, command_name: str, parameter: inspect.Parameter
) -> None:
    if parameter.name == "rules":
        parser.add_argument(
            "--same-day",
            action="store_true",
            help="balances include the same day's turnover",
        )
        parser.add_argument(
            "--open-ended-rates",
            action="store_true",
            help="rates without an end stay valid",
        )
        return
    arg_options = (
        ARGUMENTS.get(f"{command_name} {parameter.name}") or ARGUMENTS[parameter.name]
    )
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **arg_options)
    else:
        parser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            default=parameter.default,
            **arg_options,
        )


def main(argv: Sequence[str] | None = None) -> int:
    arguments = vars(build_parser().parse_args(argv))
    job, root, master, output = (
        arguments.pop(name) for name in ("job", "warehouse", "master", "output")
    )
    if "same_day" in arguments:
        arguments["rules"] = CalculationRules(
            arguments.pop("same_day"), arguments.pop("open_ended_rates")
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = job(Warehouse(get_session(master), root), **arguments)
    except BankmartError as error:
        log.error("%s", error)
        return 1
    if not isinstance(result, DataFrame):
        if result is not None:
            print(result)
    elif output:
        result.write.parquet(output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    return 0
