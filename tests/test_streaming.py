"""Tests for the streaming jobs. All input streams and files, including the invalid ones, are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from bankmart.errors import BankmartError
from bankmart.jobs.marts import fill_turnover
from bankmart.jobs.setup import register_tables
from bankmart.jobs.upkeep import compact
from bankmart.operators.sizes import fits_broadcast
from bankmart.plans.turnover import build_account_turnover
from bankmart.session import settings_for
from bankmart.sources.warehouse import Warehouse
from bankmart.streaming import accounts, loans, monitors, postings
from bankmart.streaming.feeds import read_parquet_stream
from bankmart.streaming.sinks import await_stream, read_batches, read_latest
from bankmart.tables import (
    ACCOUNTS,
    DEALS,
    DELIVERY,
    HOLIDAYS,
    POSTINGS,
    RATES,
    TURNOVER,
)
from tests import small_bank
from tests.helpers import to_multiset, make_delivery_rows, make_df, jan


class FileStreamSource:
    def __init__(self, spark, folder, table):
        self.spark = spark
        self.table = table
        self.folder = folder / f"{table.name}_feed"
        self.folder.mkdir()

    def send(self, rows):
        """Append the rows as one Parquet file and return a streaming DataFrame over the source directory."""
        make_df(self.spark, self.table, rows).coalesce(1).write.parquet(
            str(self.folder), mode="append"
        )
        return read_parquet_stream(self.spark, str(self.folder), self.table.schema)


def run_with_crash_and_restart(start_query, monkeypatch):
    """Inject a failure after each write of a micro-batch, then restart the query so it replays the batch."""
    original_write = Warehouse._write

    def write_then_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        raise OSError("made-up failure")

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "_write", write_then_fail)
        with pytest.raises(StreamingQueryException, match="made-up failure"):
            start_query().awaitTermination()
    start_query().awaitTermination()


@pytest.mark.parametrize(
    ("job", "result", "expected"),
    [
        (
            postings.maintain_turnover,
            lambda bank: bank.read(TURNOVER),
            small_bank.EXPECTED_TURNOVER,
        ),
        (
            postings.store_without_copies,
            lambda bank: read_batches(bank, postings.DISTINCT_POSTINGS),
            [row[:5] for row in small_bank.ROWS[POSTINGS]],
        ),
        (
            partial(postings.track_positions, opening_day=small_bank.JANUARY.eve),
            lambda bank: read_latest(bank, postings.POSITIONS).select(
                "account_rk", "position"
            ),
            [(1, 1120), (2, 8), (3, 665), (4, 1), (99, None)],
        ),
    ],
    ids=["turnover", "distinct postings", "positions"],
)
def test_batch_replay_does_not_lose_or_duplicate_postings(
    spark, bank, tmp_path, monkeypatch, job, result, expected
):
    source = FileStreamSource(spark, tmp_path, POSTINGS)
    rows = small_bank.ROWS[POSTINGS]
    job(bank, source.send(rows[1:])).awaitTermination()
    run_with_crash_and_restart(partial(job, bank, source.send(rows[:1])), monkeypatch)
    assert to_multiset(result(bank)) == to_multiset(expected)


def test_streamed_postings_increment_batch_loaded_mart(spark, bank, tmp_path):
    fill_turnover(bank, small_bank.JANUARY)
    source = FileStreamSource(spark, tmp_path, POSTINGS)
    for batch in ([], [(jan(9), 3, 2, 115, 2)]):
        postings.maintain_turnover(bank, source.send(batch)).awaitTermination()
    updated_rows = [(jan(9), 2, 0, 0, 4, 230), (jan(9), 3, 330, 330, 0, 0)]
    assert to_multiset(bank.read(TURNOVER)) == to_multiset(
        [
            small_bank.EXPECTED_TURNOVER[0],
            *updated_rows,
            *small_bank.EXPECTED_TURNOVER[3:],
        ]
    )


def test_small_batch_upserts_only_affected_rows_in_large_partition(
    spark, bank, tmp_path
):
    unaffected_rows = [(jan(9), account, 1, 2, 3, 4) for account in range(100, 30_000)]
    bank.create(
        TURNOVER,
        make_df(spark, TURNOVER, [*unaffected_rows, small_bank.EXPECTED_TURNOVER[1]]),
    )
    stream_df = FileStreamSource(spark, tmp_path, POSTINGS).send(
        [(jan(9), 3, 2, 115, 2)]
    )
    with settings_for(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        postings.maintain_turnover(bank, stream_df).awaitTermination()
    assert to_multiset(bank.read(TURNOVER)) == to_multiset(
        [*unaffected_rows, (jan(9), 2, 0, 0, 4, 230), (jan(9), 3, 115, 115, 0, 0)]
    )


@pytest.mark.parametrize(
    "idle_accounts", [0, 30_000], ids=["few accounts", "many accounts"]
)
@pytest.mark.parametrize("other_postings", [0, 30_000], ids=["small day", "large day"])
def test_streaming_turnover_matches_batch_across_table_sizes(
    spark, bank, tmp_path, idle_accounts, other_postings
):
    idle_rows = [
        (jan(1), jan(31), 10**6 + n, str(n), "А", 34, "810")
        for n in range(idle_accounts)
    ]
    bank.create(
        ACCOUNTS,
        make_df(spark, ACCOUNTS, small_bank.ROWS[ACCOUNTS] + idle_rows).coalesce(1),
    )
    # Account 2 is denominated in USD and has postings only in the first batch.
    extra_rows = [(jan(9), 1, 100 + n, n, n) for n in range(other_postings)]
    batches = [[(jan(9), 3, 2, 115, 2), *extra_rows], [(jan(9), 3, 1, 5, 5)]]
    source = FileStreamSource(spark, tmp_path, POSTINGS)
    with settings_for(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        for batch in batches:
            postings.maintain_turnover(bank, source.send(batch)).awaitTermination()
        assert [fits_broadcast(bank.read(table)) for table in (ACCOUNTS, TURNOVER)] == [
            not idle_rows,
            not other_postings,
        ]
    expected_df = build_account_turnover(
        make_df(spark, POSTINGS, sum(batches, [])),
        bank.read(ACCOUNTS),
        bank.read(RATES),
    )
    assert to_multiset(bank.read(TURNOVER)) == to_multiset(expected_df)


def _make_account_records(keys: range) -> list[tuple]:
    lines = [f"2018-01-01;2018-01-31;{key};{len(keys)};А;1;810" for key in keys]
    return [
        (100 - len(keys), *record[1:])
        for record in make_delivery_rows(ACCOUNTS, [";".join(ACCOUNTS.columns), *lines])
    ]


def _make_self_transfers(keys: range) -> list[tuple]:
    return [(jan(9), key, key, len(keys), 1, datetime(2018, 1, 9)) for key in keys]


def _match_with_generated_holidays(warehouse: Warehouse, deals):
    holidays = deals.selectExpr(
        *(
            name if name in deals.columns else f"NULL AS {name}"
            for name in HOLIDAYS.columns
        )
    )
    return loans.match_deals_and_holidays(
        warehouse, deals, holidays.to(HOLIDAYS.schema)
    )


@pytest.mark.parametrize(
    ("job", "fed", "rows_of", "result", "size"),
    [
        (postings.maintain_turnover, POSTINGS, _make_self_transfers, TURNOVER, 40),
        (
            postings.store_without_copies,
            POSTINGS,
            _make_self_transfers,
            postings.DISTINCT_POSTINGS,
            41,
        ),
        (
            monitors.watch_debit_bursts,
            POSTINGS,
            _make_self_transfers,
            monitors.SESSIONS,
            40,
        ),
        (
            accounts.upsert_arriving_accounts,
            DELIVERY,
            _make_account_records,
            ACCOUNTS,
            40,
        ),
        (
            _match_with_generated_holidays,
            DEALS,
            lambda keys: [
                {"deal_rk": key, "effective_from_date": jan(1)} for key in keys
            ],
            loans.MATCHES,
            43,
        ),
    ],
    ids=["turnover", "distinct postings", "bursts", "accounts", "loan matches"],
)
def test_single_row_batch_skips_unaffected_buckets(
    spark, warehouse, tmp_path, job, fed, rows_of, result, size
):
    warehouse.use_buckets(4)
    source = FileStreamSource(spark, tmp_path, fed)
    job(warehouse, source.send(rows_of(range(40)))).awaitTermination()

    def contains_key_zero(bucket: Path) -> bool:
        df = spark.read.parquet(str(bucket))
        return not df.filter(
            f"{next(name for name in df.columns if name.endswith('_rk'))} = 0"
        ).isEmpty()

    other_buckets = [
        bucket
        for bucket in Path(warehouse.root).rglob("bucket=*")
        if not contains_key_zero(bucket)
    ]
    original_files = {
        path: path.read_bytes()
        for bucket in other_buckets
        for path in bucket.glob("*.parquet")
    }
    assert len(other_buckets) >= 3
    for path in original_files:
        path.write_bytes(b"made unreadable for the test")
    job(warehouse, source.send(rows_of(range(1)))).awaitTermination()
    for path, content in original_files.items():
        assert path.exists()
        path.write_bytes(content)
    assert warehouse.read(result).count() == size


def test_batch_jobs_and_catalog_support_bucketed_warehouse(spark, bank):
    bank.use_buckets(4)
    bank.create(ACCOUNTS)
    fill_turnover(bank, small_bank.JANUARY)
    bank.replace(POSTINGS, make_df(spark, POSTINGS, [(jan(9), 2, 2, 2, 2)]))
    reopened = Warehouse(spark, bank.root, bank.base)
    fill_turnover(reopened, small_bank.JANUARY)
    assert to_multiset(reopened.read(TURNOVER)) == to_multiset(
        [(jan(9), 2, 2, 115, 2, 115)]
    )
    register_tables(reopened, "bucketed_")
    assert spark.table("bucketed_ds.md_account_d").count() == 5
    assert spark.table("bucketed_dm.dm_account_turnover_f").count() == 1
    with pytest.raises(BankmartError):
        reopened.use_buckets(8)


def test_stream_resumes_after_compaction(spark, bank, tmp_path):
    source = FileStreamSource(spark, tmp_path, POSTINGS)
    rows = small_bank.ROWS[POSTINGS]
    start_query = partial(
        postings.track_positions, bank, opening_day=small_bank.JANUARY.eve
    )
    for row in rows[:3]:
        await_stream(start_query(source.send([row])))
    assert compact(bank, postings.POSITIONS) == 5
    await_stream(start_query(source.send(rows[3:])))
    positions_df = read_latest(bank, postings.POSITIONS).select(
        "account_rk", "position"
    )
    assert to_multiset(positions_df) == to_multiset(
        [(1, 1120), (2, 8), (3, 665), (4, 1), (99, None)]
    )


def test_both_monitors_count_late_arriving_posting(spark, warehouse, tmp_path):
    source = FileStreamSource(spark, tmp_path, POSTINGS)
    for days in ([2] * 9 + [20], [21], [2]):
        stream_df = source.send(
            [(jan(1), 1, 2, 3, 3, datetime(2018, 1, day)) for day in days]
        )
        await_stream(monitors.monitor_arrivals(warehouse, stream_df))
        await_stream(monitors.watch_debit_bursts(warehouse, stream_df))
    assert sorted(
        row.postings for row in read_latest(warehouse, monitors.ARRIVALS).collect()
    ) == [1, 1, 1, 1, 10, 10]
    assert to_multiset(monitors.read_debit_bursts(warehouse)) == to_multiset(
        [(2, datetime(2018, 1, 2), datetime(2018, 1, 2), 10, 30)]
    )


def test_running_stream_drops_duplicate_arriving_years_later(
    spark, warehouse, tmp_path
):
    source = FileStreamSource(spark, tmp_path, POSTINGS)
    posting = (jan(9), 1, 2, None, 5)
    query = postings.store_without_copies(
        warehouse, source.send([(*posting, datetime(2018, 1, 9))]), every="0 seconds"
    )
    try:
        query.processAllAvailable()
        source.send(
            [
                (*posting, datetime(2025, 1, 1)),
                (jan(9), 1, 2, 0, 5, datetime(2025, 1, 1)),
            ]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_multiset(
        read_batches(warehouse, postings.DISTINCT_POSTINGS)
    ) == to_multiset([posting, (jan(9), 1, 2, 0, 5)])


def test_burst_spans_batches_and_gap_of_exactly_five_minutes(
    spark, warehouse, tmp_path
):
    source = FileStreamSource(spark, tmp_path, POSTINGS)
    start = datetime(2018, 3, 11, 1, 58)

    def make_debits(account: int, offset_seconds: float, count: int = 5) -> list[tuple]:
        return [
            (start.date(), 0, account, 1, 1, start + timedelta(seconds=offset_seconds))
        ] * count

    expected = [(1, start, start + timedelta(seconds=300), 10, 10)]
    for batch in (
        make_debits(1, 0) + make_debits(2, 0),
        make_debits(3, 300),
        make_debits(1, 300) + make_debits(2, 300.000001),
    ):
        monitors.watch_debit_bursts(warehouse, source.send(batch)).awaitTermination()
    assert (
        to_multiset(read_batches(warehouse, monitors.ALERTS))
        == to_multiset(monitors.read_debit_bursts(warehouse))
        == to_multiset(expected)
    )

    monitors.watch_debit_bursts(
        warehouse, source.send(make_debits(1, 3_600))
    ).awaitTermination()
    assert (
        to_multiset(read_batches(warehouse, monitors.ALERTS))
        == to_multiset(monitors.read_debit_bursts(warehouse))
        == to_multiset(expected)
    )


def test_sessionization_across_midnight_is_independent_of_arrival_order(
    spark, warehouse, tmp_path, monkeypatch
):
    rng = random.Random(8)
    source = FileStreamSource(spark, tmp_path, POSTINGS)
    start = datetime(2018, 1, 1, 22)
    rows = [
        (
            jan(1),
            0,
            rng.randrange(4),
            1,
            2,
            start + timedelta(seconds=rng.randrange(14_400)),
        )
        for _ in range(400)
    ]
    expected = []
    for account, timestamp in sorted((row[2], row[5]) for row in rows):
        extends_session = (
            expected
            and expected[-1][0] == account
            and (timestamp - expected[-1][2]).total_seconds() <= 300
        )
        _, session_start, _, count, amount = (
            expected.pop() if extends_session else (account, timestamp, timestamp, 0, 0)
        )
        expected.append((account, session_start, timestamp, count + 1, amount + 2))
    warehouse.use_buckets(3)
    monitors.watch_debit_bursts(warehouse, source.send(rows[:150])).awaitTermination()
    run_with_crash_and_restart(
        partial(monitors.watch_debit_bursts, warehouse, source.send(rows[150:])),
        monkeypatch,
    )
    assert to_multiset(
        monitors.read_debit_bursts(warehouse, min_postings=1)
    ) == to_multiset(expected)


def test_older_account_file_does_not_overwrite_newer_records(
    spark, warehouse, tmp_path, monkeypatch
):
    def make_csv_lines(*account_numbers: str) -> list[str]:
        lines = [
            f"2018-01-01;2018-01-31;{key};{number};А;1;810"
            for key, number in enumerate(account_numbers)
        ]
        return [";".join(ACCOUNTS.columns), *lines]

    source = FileStreamSource(spark, tmp_path, DELIVERY)
    records = make_delivery_rows(
        ACCOUNTS,
        make_csv_lines("older", "only in older"),
        make_csv_lines("newer"),
        make_csv_lines("refused", "too long" * 3),
    )
    accounts.upsert_arriving_accounts(
        warehouse, source.send(row for row in records if row[0] > 1)
    ).awaitTermination()
    late_df = source.send(row for row in records if row[0] == 1)
    run_with_crash_and_restart(
        partial(accounts.upsert_arriving_accounts, warehouse, late_df), monkeypatch
    )
    assert to_multiset(
        warehouse.read(ACCOUNTS).select("account_number")
    ) == to_multiset([("newer",), ("only in older",)])
    assert to_multiset(
        warehouse.findings("refused_files/md_account_d").select("file_no", "rule")
    ) == to_multiset([(3, "length")])


def test_csv_upsert_precedence_follows_file_number_not_arrival_order(
    warehouse, tmp_path
):
    landing_dir = tmp_path / "in box 100%"
    landing_dir.mkdir()
    for suffix, account_number in [
        ("10", "newer"),
        ("9", "older"),
        ("notes", "ignored"),
        ("11", "too long" * 3),
    ]:
        lines = [
            ";".join(ACCOUNTS.columns),
            f"2018-01-01;2018-01-31;1;{account_number};А;1;810",
        ]
        (landing_dir / f"md_account_d_{suffix}.csv").write_text(
            "\r\n".join(lines), encoding="utf-8"
        )
        await_stream(accounts.upsert_arriving_files(warehouse, str(landing_dir)))
    assert to_multiset(
        warehouse.read(ACCOUNTS).select("account_number")
    ) == to_multiset([("newer",)])
    validation_df = warehouse.findings("file_verdicts/md_account_d").select(
        "file_no", "accepted"
    )
    assert to_multiset(validation_df) == to_multiset(
        [(10, True), (9, True), (11, False)]
    )


def test_deals_and_holidays_join_exactly_once_in_any_arrival_order(
    spark, warehouse, tmp_path, monkeypatch
):
    def make_versions(*keys: int | None) -> list[dict]:
        return [
            {"deal_rk": key, "effective_from_date": date(2023, 1, 1)} for key in keys
        ]

    deals = FileStreamSource(spark, tmp_path, DEALS)
    holidays = FileStreamSource(spark, tmp_path, HOLIDAYS)
    start_query = partial(loans.match_deals_and_holidays, warehouse)
    start_query(
        deals.send(make_versions(1, 3, None)), holidays.send(make_versions(2, 3, None))
    ).awaitTermination()
    assert to_multiset(
        read_batches(warehouse, loans.MATCHES).select("deal_rk")
    ) == to_multiset([(3,)])
    run_with_crash_and_restart(
        partial(
            start_query,
            deals.send(make_versions(2, 3, 4)),
            holidays.send(make_versions(1, 3, 5)),
        ),
        monkeypatch,
    )
    assert to_multiset(
        read_batches(warehouse, loans.MATCHES).select("deal_rk")
    ) == to_multiset([(1,), (2,), *[(3,)] * 4])
