"""Encode and parse WARC 1.1 files (ISO 28500) in which each record is a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

GZIP_WINDOW = 16 + zlib.MAX_WBITS
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"
READ_BYTES = 1 << 20
# zlib copies any unconsumed input, so feed it small chunks.
FEED_BYTES = 1 << 14
INFLATE_BYTES = 1 << 16
MAX_HEADER_BYTES = 1 << 24
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

_HTTP_HEAD_END = re.compile(rb"\r?\n\r?\n")
_LENGTH = re.compile(r"[0-9]{1,18}")


class Record(NamedTuple):
    """A record parsed from one gzip member. Header names are lowercased, and ``fault`` is None if the record is valid."""

    offset: int
    fields: dict[str, str]
    http_fields: dict[str, str]
    payload: bytes | None
    fault: str | None


class _CorruptMemberError(Exception):
    """Raised when a gzip member does not contain a correctly framed record."""


def digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def encode_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize and compress one record, adding its content length and block digest to the header."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    header = "".join(
        [
            "WARC/1.1\r\n",
            *(f"{name}: {value}\r\n" for name, value in all_fields.items()),
            "\r\n",
        ]
    )
    return zlib.compress(header.encode() + block + BLANK_LINE, wbits=GZIP_WINDOW)


def content_length(fields: Mapping[str, str]) -> int | None:
    declared_length = fields.get("content-length", "")
    return int(declared_length) if _LENGTH.fullmatch(declared_length) else None


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records in file order, keeping one in memory at a time.

    A corrupt byte range yields a single record with only an offset and a fault, and reading resumes after it.
    """
    reader = _GzipMemberReader(stream)
    recovering = False
    while reader.start_next():
        offset = reader.offset
        try:
            fields, block = _parse_member(reader)
        except (_CorruptMemberError, zlib.error) as error:
            if not recovering:
                yield Record(
                    offset,
                    {},
                    {},
                    None,
                    (
                        str(error)
                        if isinstance(error, _CorruptMemberError)
                        else "bad gzip data"
                    ),
                )
            recovering = True
            reader.find_next(offset + 1)
        else:
            recovering = False
            yield _verify_record(offset, fields, block)


class _GzipMemberReader:
    """Decompresses a stream's gzip members sequentially, returning a bounded number of bytes per call."""

    def __init__(self, stream: BinaryIO):
        self.offset = 0
        self._stream = stream
        self._unread = memoryview(b"")
        self._inflater = zlib.decompressobj(GZIP_WINDOW)

    def start_next(self) -> bool:
        self._inflater = zlib.decompressobj(GZIP_WINDOW)
        return self._refill()

    def inflate(self) -> bytes:
        """Decompress the member's next chunk; return empty bytes once it has ended and its checksum is verified."""
        while not self._inflater.eof:
            if not self._refill():
                raise _CorruptMemberError("truncated")
            chunk = self._unread[:FEED_BYTES]
            inflated = self._inflater.decompress(chunk, INFLATE_BYTES)
            consumed = len(chunk) - len(
                self._inflater.unused_data
                if self._inflater.eof
                else self._inflater.unconsumed_tail
            )
            self._unread, self.offset = self._unread[consumed:], self.offset + consumed
            if inflated:
                return inflated
        return b""

    def find_next(self, offset: int) -> None:
        """Seek to the first gzip magic number at or after ``offset``, or to EOF if there is none."""
        while True:
            self._stream.seek(offset)
            chunk = self._stream.read(READ_BYTES)
            position = chunk.find(GZIP_MAGIC)
            if position >= 0 or len(chunk) < len(GZIP_MAGIC):
                position = position if position >= 0 else len(chunk)
                self._unread, self.offset = (
                    memoryview(chunk)[position:],
                    offset + position,
                )
                return
            offset += len(chunk) - len(GZIP_MAGIC) + 1

    def _refill(self) -> bool:
        self._unread = self._unread or memoryview(self._stream.read(READ_BYTES))
        return bool(self._unread)


def _parse_member(reader: _GzipMemberReader) -> tuple[dict[str, str], bytes]:
    """Parse the current member into header fields and a content block. Its Content-Length bounds decompression."""
    buffer = bytearray()
    while (header_size := buffer.find(BLANK_LINE)) < 0:
        if len(buffer) > MAX_HEADER_BYTES or not (chunk := reader.inflate()):
            raise _CorruptMemberError("bad header")
        buffer += chunk
    fields = _parse_header_fields(buffer[:header_size])
    block_size = content_length(fields)
    if not buffer.startswith(b"WARC/") or block_size is None:
        raise _CorruptMemberError("bad header")
    del buffer[: header_size + len(BLANK_LINE)]
    while len(buffer) <= block_size + len(BLANK_LINE) and (chunk := reader.inflate()):
        buffer += chunk
    if buffer[block_size:] != BLANK_LINE:
        raise _CorruptMemberError("wrong length")
    del buffer[block_size:]
    return fields, bytes(buffer)


def _parse_header_fields(header: bytes | bytearray) -> dict[str, str]:
    """Parse the header fields after the start line, unfolding continuation lines that begin with whitespace."""
    lines = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace")).split("\n")[1:]
    return {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def _verify_record(offset: int, fields: dict[str, str], block: bytes) -> Record:
    http_fields, payload, fault = {}, block, None
    if fields.get("content-type", "").startswith("application/http") and (
        separator := _HTTP_HEAD_END.search(block)
    ):
        http_fields = _parse_header_fields(block[: separator.start()])
        payload = block[separator.end() :]
    is_revisit = fields.get("warc-type") == "revisit"
    is_partial = (
        is_revisit or "warc-truncated" in fields or "warc-segment-number" in fields
    )
    if not _digest_matches(fields.get("warc-block-digest", ""), block):
        fault = "wrong block digest"
    elif not is_partial and not _digest_matches(
        fields.get("warc-payload-digest", ""), payload
    ):
        fault = "wrong payload digest"
    return Record(offset, fields, http_fields, None if is_revisit else payload, fault)


def _digest_matches(labelled_digest: str, content: bytes) -> bool:
    """Check a base32 or hex digest. Digests are optional, so a missing digest or unknown algorithm passes."""
    algorithm, _, expected = labelled_digest.lower().partition(":")
    if (algorithm := algorithm.replace("-", "")) not in DIGEST_ALGORITHMS:
        return True
    actual = hashlib.new(algorithm, content).digest()
    return expected.rstrip("=") in (
        base64.b32encode(actual).decode().lower().rstrip("="),
        actual.hex(),
    )
