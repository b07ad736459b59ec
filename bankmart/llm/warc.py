"""Write pages to WARC archives and read them back, one task per file.

Files are streamed through Arrow's file systems (local or mounted, HDFS, S3, GCS, Azure), so a task keeps
only one batch of records in memory regardless of archive size.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from string import punctuation
from urllib.parse import quote
from uuid import UUID, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, regexp_extract, sha2, struct, unhex
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bankmart.errors import BankmartError
from bankmart.llm import warc_format
from bankmart.llm.batches import SLICE_BYTES, map_batches, slice_batches
from bankmart.llm.expressions import to_utf8_bytes, to_valid_text
from bankmart.operators.joins import skew_lookup_join
from bankmart.sources import files
from bankmart.sources.scratch import materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = """
    path string, offset long, record_type string, record_id string, refers_to string, target_uri string,
    date string, content_type string, payload_bytes long, payload_digest string, payload binary, fault string
"""
# Estimated size of a record's non-payload columns, so that batches without payloads are bounded too.
BYTES_PER_RECORD = 500


def write_archives(
    pages: DataFrame,
    folder: str,
    crawled_at: datetime | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write one record per row (``page_id``, ``url``, ``html``); return each file's ``path`` and ``records`` count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest ``page_id``
    becomes a response record and the rest become revisit records that refer to it. Rows that tie for that id
    are all responses, and null ids sort lowest. Null HTML is written as empty, a missing URL becomes
    ``about:blank``, and other columns are ignored. Empty input writes no files. ``folder`` must not already
    contain archives.

    Each file is renamed to its final name only once complete, and a retried task overwrites it with the same records.
    """
    spark = pages.sparkSession
    if files.has_glob_match(spark, f"{folder}/*.warc.gz"):
        raise BankmartError(f"{folder} already holds archives")
    files.make_folder(spark, folder)
    payloads = pages.select(
        struct("page_id", to_valid_text("url").alias("url")).alias("page"),
        to_utf8_bytes("html").alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    originals = materialize(
        payloads.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page").alias("original"), count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    uri = (
        files.resolve_hadoop_path(spark, files.qualify_path(spark, folder))[1]
        .toUri()
        .toASCIIString()
    )
    date = (
        (crawled_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(_write_file, folder=uri, date=date, crawl=uuid4())
    return materialize(
        map_batches(
            skew_lookup_join(payloads, originals, ["content"]),
            write_partition,
            "path string, records long",
        )
    )


def read_archives(
    spark: SparkSession, path: str, with_payloads: bool = True
) -> DataFrame:
    """Read the ``*.warc.gz`` files under ``path`` into one row per record, using ``RECORD_SCHEMA``.

    Lengths, gzip checksums and digests are verified even when ``with_payloads`` is false. An invalid record has
    its ``fault`` set and does not abort the read. A revisit record has no payload, but reports the size and
    digest of the original payload.
    """
    archives = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    ).select("path")
    read_partition = partial(
        _read_files,
        schema=to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA)),
        with_payloads=with_payloads,
    )
    return map_batches(archives, read_partition, RECORD_SCHEMA)


def parse_page_id(record_id: str | Column) -> Column:
    """Extract the page id from a record id generated by ``write_archives``; return null for any other id."""
    return regexp_extract(record_id, r"#page=(-?[0-9]+)>$", 1).try_cast("long")


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, crawl: UUID
) -> Iterator[pa.RecordBatch]:
    rows = (
        row for batch in slice_batches(batches, "payload") for row in batch.to_pylist()
    )
    if (first_row := next(rows, None)) is None:
        return
    filesystem, location = FileSystem.from_uri(folder)
    filename = f"part-{TaskContext.get().partitionId():06}.warc.gz"
    temp_path = f"{location}/_{uuid4().hex}"
    record_count = 0
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=warc_format.READ_BYTES
    ) as stream:
        for row in chain([first_row], rows):
            stream.write(_build_page_record(date, crawl, **row))
            record_count += 1
    filesystem.move(temp_path, f"{location}/{filename}")
    yield pa.record_batch({"path": [f"{folder}/{filename}"], "records": [record_count]})


def _build_page_record(
    date: str,
    crawl: UUID,
    page: dict,
    payload: bytes,
    content: bytes,
    original: dict | None,
) -> bytes:
    def build_target_uri(page_info: dict) -> str:
        return quote(page_info["url"], safe=punctuation) or "about:blank"

    def build_record_id(page_info: dict) -> str:
        record_uuid = uuid5(
            crawl, f"{page_info['page_id']} {content.hex()} {page_info['url']}"
        )
        return f"<{record_uuid.urn}#page={page_info['page_id']}>"

    is_revisit = original is not None and original["page_id"] != page["page_id"]
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": build_target_uri(page),
        "WARC-Payload-Digest": warc_format.digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(original),
            "WARC-Refers-To-Target-URI": build_target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return warc_format.encode_record(
        fields, http_header.encode() + (b"" if is_revisit else payload)
    )


def _read_files(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, with_payloads: bool
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        filesystem, location = FileSystem.from_uri(
            quote(path.replace("s3a://", "s3://", 1), safe="/:@")
        )
        with filesystem.open_input_file(location) as stream:
            for record in warc_format.read_records(stream):
                payload = record.payload if with_payloads else None
                rows.append(_record_to_row(record) | {"path": path, "payload": payload})
                buffered_bytes += BYTES_PER_RECORD + len(payload or b"")
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _record_to_row(record: warc_format.Record) -> dict:
    offset, fields, http_fields, payload, fault = record
    return {
        "offset": offset,
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to": fields.get("warc-refers-to"),
        "target_uri": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "content_type": (http_fields or fields).get("content-type"),
        "payload_bytes": (
            warc_format.content_length(http_fields) if payload is None else len(payload)
        ),
        "payload_digest": fields.get("warc-payload-digest"),
        "fault": fault,
    }
