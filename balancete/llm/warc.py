"""Write pages as WARC 1.1 archives, and read .warc.gz files of any size in parallel.

Each record is a separate gzip member, which makes files splittable. A task scans its byte range for the gzip magic
bytes and validates each candidate by decompressing it and parsing a WARC header. It then reads members sequentially,
and owns those that start inside its range, even if they end beyond it.
"""

import base64
import hashlib
import re
import string
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain, starmap
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from balancete import storage
from balancete.llm.files import create_output_dir, open_for_reading, published
from balancete.llm.frames import limit_arrow_batch_size, estimate_num_partitions
from balancete.llm.text import BLOCK_BYTES, blocks
from balancete.operators.joins import look_up

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_FORMAT = zlib.MAX_WBITS | 16
BLANK_LINE = b"\r\n\r\n"
VERSION_LINE = re.compile(rb"WARC/\d\.\d+\r\n")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# WARC extension fields that store ids from the pages table.
PAGE_ID = "WARC-Page-ID"
REFERS_TO_PAGE_ID = "WARC-Refers-To-Page-ID"

READ_BYTES, INFLATE_BYTES = 2**14, 2**18
# Estimated overhead per record on top of its block, so batches of empty records are also bounded.
HEADER_BYTES = 1024
# Deflate stores at most this many bytes verbatim before inserting its own block header.
STORED_BLOCK_BYTES = 2**16

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "warc_headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "verified": pa.bool_(),
        "resumed_at": pa.int64(),
    }
)


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _encode_target_uri(url: str | None) -> str:
    """Percent-encode whitespace, control and non-ASCII characters so the URL is safe to use in a header."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _encode_record(page: dict, date: str, location: str) -> bytes:
    payload = page["payload"]
    original_id = page["first_id"]
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if original_id is None or original_id == page["page_id"]:
        block += payload
        name = location if original_id is None else f"{original_id}/{digest}"
        headers = {
            "WARC-Type": "response",
            "WARC-Record-ID": _record_id(f"{date}/{name}"),
        }
    else:
        headers = {
            "WARC-Type": "revisit",
            "WARC-Record-ID": _record_id(f"{date}/{location}"),
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(f"{date}/{original_id}/{digest}"),
            "WARC-Refers-To-Date": date,
            REFERS_TO_PAGE_ID: original_id,
        }
    headers |= {
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        PAGE_ID: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in headers.items()
                if value is not None
            ),
        ]
    )
    compressor = zlib.compressobj(wbits=GZIP_FORMAT)
    return (
        compressor.compress(header_text.encode() + BLANK_LINE + block + BLANK_LINE)
        + compressor.flush()
    )


def write_warc(
    pages: DataFrame,
    output_dir: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row (`page_id`, `url`, `html`) to a new directory and return a manifest of files and sizes.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id is written as a response,
    and the others as revisit records with no body. Null html becomes an empty payload, and a null or empty URL becomes
    `about:blank`. A page with a null id is never a revisit target, and rows that duplicate the original's id and
    payload are also written as responses. Other columns are ignored. Empty input produces no archives. Each page is a
    single record, so its task needs a few times its size in memory.
    """
    spark = pages.sparkSession
    output_dir = create_output_dir(spark, output_dir)
    limit_arrow_batch_size()
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_archive(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for block in blocks(batch["payload"])
            for row in batch[block].to_pylist()
        )
        if (first_row := next(rows, None)) is None:
            return
        name = f"pages-{TaskContext.get().partitionId():07d}.warc.gz"
        size = 0
        with published(f"{output_dir}/{name}") as stream:
            for count, page in enumerate(chain([first_row], rows), 1):
                size += stream.write(
                    _encode_record(page, date, f"{output_dir}/{name}/{count}")
                )
        yield pa.record_batch({"file": [name], "n_records": [count], "n_bytes": [size]})

    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    # Join back only the duplicated payloads, which avoids shuffling the pages when there are few duplicates.
    duplicates = (
        rows.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.when(F.count("*") > 1, F.min("page_id")).alias("first_id"))
        .where(F.isnotnull("first_id"))
    )
    annotated = look_up(
        rows, storage.materialize(duplicates), ["content"], "left"
    ).drop("content")
    manifest_path = storage.join_path(output_dir, "manifest")
    annotated.mapInArrow(
        write_archive, "file string, n_records long, n_bytes long"
    ).write.parquet(manifest_path)
    return spark.read.parquet(manifest_path)


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    """Parse the header fields after the first line into a dict with lowercase keys, unfolding continuation lines."""
    lines = re.sub(r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    return {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def _number(headers: dict[str, str], name: str) -> int | None:
    text = headers.get(name.lower(), "")
    return (
        int(text)
        if re.fullmatch("-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
        else None
    )


Record = tuple[dict[str, str], bytes]


class _CorruptMemberError(Exception):
    """Raised when a gzip member fails decompression or its checksum, or contains anything but complete records."""


class _MemberDecompressor:
    """Single-pass streaming decompressor for a gzip member that buffers little more than the current record."""

    def __init__(self, read: Callable[[int], bytes], at: int):
        self._read, self._at = read, at
        self._inflater = zlib.decompressobj(GZIP_FORMAT)
        self._data = bytearray()

    @property
    def end(self) -> int:
        """The offset just past the member, valid once all its records have been read."""
        return self._at - len(self._inflater.unused_data)

    def _holds(self, size: int) -> bool:
        """Decompress until `size` bytes are buffered. Return False if the member ends first."""
        while len(self._data) < size and not self._inflater.eof:
            if not (chunk := self._inflater.unconsumed_tail):
                chunk = self._read(self._at)
                self._at += len(chunk)
            if not chunk:
                raise _CorruptMemberError
            try:
                self._data += self._inflater.decompress(chunk, INFLATE_BYTES)
            except zlib.error as error:
                raise _CorruptMemberError from error
        return len(self._data) >= size

    def _take(self, size: int) -> bytes:
        """Consume and return `size` bytes, discarding the blank line that follows them."""
        if not self._holds(size + len(BLANK_LINE)) and len(self._data) < size:
            raise _CorruptMemberError
        data = bytes(memoryview(self._data)[:size])
        del self._data[: size + len(BLANK_LINE)]
        return data

    def records(self) -> Iterator[Record]:
        while self._holds(READ_BYTES) or self._data:
            if not VERSION_LINE.match(self._data):
                raise _CorruptMemberError
            while (
                header_end := self._data.find(BLANK_LINE)
            ) < 0 and not self._inflater.eof:
                self._holds(2 * len(self._data))
            headers = _parse_headers(self._take(max(header_end, 0)))
            if (length := _number(headers, "Content-Length")) is None or length < 0:
                raise _CorruptMemberError
            yield headers, self._take(length)


class _GzipMember(NamedTuple):
    """A gzip member or a corrupt byte range. A corrupt range has no records and is falsy."""

    records: Iterable[Record]
    end: int
    verified: bool = False

    def __bool__(self) -> bool:
        return bool(self.records)


class Archive:
    """Random-access reader for one .warc.gz file. Memory scales with the largest record, not the largest member."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._window, self._window_start = b"", 0

    def members(self, start: int, stop: int) -> Iterator[tuple[int, _GzipMember]]:
        """Yield the offset and content of each member and corrupt byte range owned by this split.

        The next split cannot verify members just before corrupt data, so this split reads past `stop` to cover them.
        """
        offset = self._first_member(start, stop, self._runs_on) if start else 0
        verified = True
        while offset < self._size and (
            offset < stop or not verified or not self._runs_on(offset)
        ):
            if member := self._member_at(offset):
                yield offset, member._replace(verified=verified)
                offset = member.end
            else:
                resumed_at = self._first_member(offset + 1, self._size, self._member_at)
                yield offset, _GzipMember([], resumed_at)
                offset = resumed_at
                verified = self._runs_on(resumed_at)

    def _read(self, at: int) -> bytes:
        """Read up to READ_BYTES, using a read-ahead buffer to avoid many small requests to remote storage."""
        if (
            not self._window_start
            <= at
            <= min(at + READ_BYTES, self._size)
            <= self._window_start + len(self._window)
        ):
            self._window_start = min(at, self._size)
            self._window = self._file.read_at(
                min(64 * READ_BYTES, self._size - self._window_start),
                self._window_start,
            )
        return self._window[
            at - self._window_start : at - self._window_start + READ_BYTES
        ]

    def _first_member(
        self, start: int, stop: int, predicate: Callable[[int], object]
    ) -> int:
        """Return the first member offset in the range that satisfies `predicate`, or the file size if there is none."""
        while start < min(stop, self._size):
            magic_index = self._read(start).find(GZIP_MAGIC)
            if magic_index < 0:
                start += READ_BYTES - len(GZIP_MAGIC) + 1
            elif start + magic_index < stop and predicate(start + magic_index):
                return start + magic_index
            else:
                start += magic_index + 1
        return self._size

    def _runs_on(self, at: int) -> bool:
        """Check whether consecutive valid members from `at` reach EOF or extend too far to be nested in a payload.

        An archived .warc.gz is incompressible, so its members appear verbatim inside the enclosing record.
        """
        lookahead_end = min(at + STORED_BLOCK_BYTES, self._size)
        while at < lookahead_end:
            if not (member := self._member_at(at)):
                return False
            at = member.end
        return True

    def _member_at(self, at: int) -> _GzipMember | None:
        """Return the member at an offset, or None if corrupt. Large ones are validated, then decompressed again on read."""
        decompressor = _MemberDecompressor(self._read, at)
        buffered_records = []
        size = 0
        try:
            for record in decompressor.records():
                size += len(record[1]) + HEADER_BYTES
                if size <= BLOCK_BYTES:
                    buffered_records.append(record)
        except _CorruptMemberError:
            return None
        return (
            _GzipMember(
                (
                    buffered_records
                    if size <= BLOCK_BYTES
                    else _MemberDecompressor(self._read, at).records()
                ),
                decompressor.end,
            )
            or None
        )


def _record_to_row(headers: dict[str, str], block: bytes) -> dict:
    http_headers, payload = {}, block
    if headers.get("content-type", "").lower().startswith("application/http"):
        raw_headers, _, payload = block.partition(BLANK_LINE)
        http_headers = _parse_headers(raw_headers)
    record_type = headers.get("warc-type")
    return {
        "record_type": record_type,
        "record_id": headers.get("warc-record-id"),
        "url": headers.get("warc-target-uri"),
        "page_id": _number(headers, PAGE_ID),
        "refers_to": _number(headers, REFERS_TO_PAGE_ID),
        "payload_digest": headers.get("warc-payload-digest"),
        "payload_bytes": (
            _number(http_headers, "Content-Length")
            if record_type == "revisit"
            else len(payload)
        ),
        "warc_headers": headers,
        "http_headers": http_headers,
        "payload": payload,
    }


def _read_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_for_reading(split["file"]) as file:
            for offset, member in Archive(file).members(split["start"], split["stop"]):
                corrupt_row = {"record_type": "damaged", "resumed_at": member.end}
                for row in (
                    starmap(_record_to_row, member.records) if member else [corrupt_row]
                ):
                    rows.append(
                        {
                            "file": split["file"],
                            "offset": offset,
                            "verified": member.verified,
                            **row,
                        }
                    )
                    buffered_bytes += len(row.get("payload", b"")) + HEADER_BYTES
                    if buffered_bytes >= BLOCK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def read_warc(
    spark: SparkSession, path: str, *, split_bytes: int = 32 * 2**20
) -> DataFrame:
    """Read the .warc.gz files at or below `path` into a DataFrame with RECORD_SCHEMA, one row per record.

    `payload` is the record block without any HTTP headers. Revisit records have no payload, and their `payload_bytes`
    and `payload_digest` describe the original. Each corrupt or truncated byte range produces one `damaged` row with
    its offset. Its `resumed_at` is the offset of the next member with a valid checksum, or the file size if none.

    Records after corrupt data are `verified` if valid records continue for 64 KiB or to the end of the file.
    Unverified records are also returned, but may come from an archive nested in the corrupt record's payload. The
    result does not depend on `split_bytes`. A directory with no archives returns no rows. A task needs a few times its
    largest record in memory. A file gzipped as a whole is also streamed record by record, but by a single task.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    files = reader.load(str(path)).select(F.col("path").alias("file"), "length")
    total_bytes = files.agg(F.zeroifnull(F.sum("length"))).first()[0]
    split_starts = F.explode(
        F.sequence(
            F.lit(0), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(split_bytes)
        )
    )
    return (
        files.select("file", split_starts.alias("start"))
        .withColumn("stop", F.col("start") + split_bytes)
        .repartition(
            estimate_num_partitions(files, total_bytes, max(split_bytes, BLOCK_BYTES))
        )
        .mapInArrow(_read_ranges, from_arrow_schema(RECORD_SCHEMA))
    )
