"""Round-trip tests for WARC archives. Pages are synthetic, and some archives are deliberately corrupted."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import random

import pytest

from bankmart.errors import BankmartError
from bankmart.llm import queries, queries_sql, warc_format
from bankmart.llm.warc import parse_page_id, read_archives, write_archives
from tests.helpers import to_multiset, make_df
from tests.llm.corpus import (
    generate_text,
    read_sample_rows,
    run_duckdb_query,
    with_clashing_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"
VALID_RECORD = warc_format.encode_record({"WARC-Type": "resource"}, b"sound")


def make_warc_record(headers: str, block: bytes) -> bytes:
    return gzip.compress(
        f"WARC/1.0\r\n{headers}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


CORRUPT_RECORDS = {
    "bad gzip data": VALID_RECORD[:-6] + b"\xff" + VALID_RECORD[-5:],
    "bad header": gzip.compress(b"not a record"),
    "wrong length": make_warc_record("Content-Length: 2", b"abc"),
    "wrong block digest": make_warc_record(
        f"Content-Length: 3\r\nWARC-Block-Digest: {warc_format.digest(b'abd')}", b"abc"
    ),
    "wrong payload digest": make_warc_record(
        "Content-Length: 3\r\nWARC-Payload-Digest: md5:00", b"abc"
    ),
    None: make_warc_record(
        f"content-length:\r\n 3\r\nWARC-Block-Digest: SHA-256:{hashlib.sha256(b'abc').hexdigest()}",
        b"abc",
    ),
}


@pytest.mark.parametrize("fault", CORRUPT_RECORDS)
def test_reports_corrupt_record_and_reads_adjacent_records(fault):
    records = list(
        warc_format.read_records(
            io.BytesIO(VALID_RECORD + CORRUPT_RECORDS[fault] + VALID_RECORD)
        )
    )
    offsets = [0, len(VALID_RECORD), len(VALID_RECORD) + len(CORRUPT_RECORDS[fault])]
    assert [(record.offset, record.fault) for record in records] == list(
        zip(offsets, [None, fault, None])
    )


def test_reports_truncated_final_record():
    for size in range(1, len(VALID_RECORD)):
        records = warc_format.read_records(
            io.BytesIO(VALID_RECORD + VALID_RECORD[:size])
        )
        assert [record.fault for record in records] == [None, "truncated"]


def test_records_are_framed_by_length_regardless_of_payload():
    blocks = [
        b"",
        b"\r\n\r\nWARC/1.1\r\n\r\n",
        VALID_RECORD,
        random.Random(0).randbytes(3_000_000),
        bytes(5_000_000),
    ]
    archive = b"".join(
        warc_format.encode_record({"WARC-Type": "resource"}, block) for block in blocks
    )
    assert [
        record.payload for record in warc_format.read_records(io.BytesIO(archive))
    ] == blocks


def test_edge_case_pages_round_trip(spark, tmp_path, without_broadcasts):
    long_text = generate_text(1, 400_000)
    archive_dir = str(tmp_path / "a folder 100%")
    rows = [
        (1, "http://a.example/\r\nX: é", "same"),
        (2, None, "same"),
        (2, None, "same"),
        (None, "", "same"),
    ]
    rows += [
        (3, "u", None),
        (4, "u", ""),
        (5, "u", long_text),
        *((n, "u", "hot") for n in range(10, 3_000)),
    ]
    manifest_df = write_archives(
        with_clashing_columns(make_df(spark, PAGES_SCHEMA, rows)), archive_dir
    )
    records_df = read_archives(spark, archive_dir)
    result_df = records_df.select(
        parse_page_id("record_id"),
        parse_page_id("refers_to"),
        "payload_bytes",
        "payload",
        "fault",
    )
    expected = [
        (1, 2, 4, None),
        (2, None, 4, b"same"),
        (2, None, 4, b"same"),
        (None, 2, 4, None),
        (3, 4, 0, None),
    ]
    expected += [
        (4, None, 0, b""),
        (5, None, len(long_text.encode()), long_text.encode()),
        (2_999, None, 3, b"hot"),
    ]
    expected += [(n, 2_999, 3, None) for n in range(10, 2_999)]
    assert to_multiset(result_df) == to_multiset((*row, None) for row in expected)
    assert sum(row.records for row in manifest_df.collect()) == len(rows)
    assert (
        records_df.select("refers_to")
        .dropna()
        .subtract(records_df.select("record_id"))
        .count()
        == 0
    )
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
        for path in tmp_path.glob("*/*")
    )
    with pytest.raises(BankmartError):
        write_archives(make_df(spark, PAGES_SCHEMA), archive_dir)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "aé"), (4, "u", "aé")]
    write_archives(
        make_df(spark, PAGES_SCHEMA, rows), str(tmp_path), min_revisit_bytes=3
    )
    result_df = read_archives(spark, str(tmp_path)).select(
        parse_page_id("record_id"), "record_type"
    )
    assert dict(result_df.collect()) == {
        1: "response",
        2: "response",
        3: "revisit",
        4: "response",
    }


def test_empty_input_writes_no_records(spark, tmp_path):
    assert write_archives(make_df(spark, PAGES_SCHEMA), str(tmp_path)).count() == 0
    assert read_archives(spark, str(tmp_path)).count() == 0


def test_archived_pages_match_reference_on_sample_data(spark, data_dir):
    result_df = queries.archived_pages(spark, data_dir)
    assert to_multiset(result_df.drop("payload_digest", "fault")) == to_multiset(
        run_duckdb_query(data_dir, queries_sql.PAGE_RECORD_TYPES)
    )
    assert to_multiset(
        result_df.select("page_id", "payload_digest", "fault")
    ) == to_multiset(
        (
            page["page_id"],
            base64.b32encode(hashlib.sha1(page["html"].encode()).digest()).decode(),
            None,
        )
        for page in read_sample_rows(data_dir, "pages")
    )
