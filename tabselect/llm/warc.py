"""Write web pages as WARC 1.1 archives and read them back, one task per file.

Each record is a separate gzip member, so it can be fetched by offset. Large payloads are deduplicated: one page is
stored as a response record, and the others become revisit records that refer to it.

Archives are written to a temporary file and renamed on completion to a name that includes their content hash. A
retried task therefore either rewrites the same file or leaves an orphan file, which readers ignore because it is
not listed in the Spark-committed ``manifest/``.
"""

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sha1, struct, unix_micros
from pyspark.sql.pandas.types import from_arrow_schema

from tabselect.functions.columns import column
from tabselect.llm.batches import prepare_workers, slices_by_bytes, normalized_text
from tabselect.operators.joins import lookup_join
from tabselect.sources import files
from tabselect.sources.tables import read_parquet, write_parquet

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"

_GZIP_WBITS = 31
_READ_BYTES = 1 << 13
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20
_RECORD_OVERHEAD_BYTES = 500
_MAX_TASKS = 200_000
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")

_CAPTURE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "record_type": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "refers_to": pa.int64(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_CAPTURE_WITH_PAYLOAD_SCHEMA = _CAPTURE_SCHEMA.append(pa.field("payload", pa.binary()))


def write_archives(
    pages: DataFrame,
    path: str,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    fetched_at: str | None = None,
    min_revisit_bytes: int = 1_000,
    archive_bytes: int = 1 << 30,
    compression_level: int = 4,
) -> DataFrame:
    """Write one record per row to a new directory and return the manifest: ``archive``, ``records``, ``bytes``.

    Among pages sharing a payload of at least ``min_revisit_bytes``, the one with the largest id is the response.
    Duplicates are found by digest, without shuffling payloads. Null HTML becomes an empty payload, a null or empty
    URL becomes ``about:blank``, and a missing capture time defaults to the Unix epoch. Rows with a null id are always
    responses, and duplicate rows produce duplicate records. Empty input produces no archives.
    """
    spark = pages.sparkSession
    files.require_absent(spark, path)
    prepare_workers(spark)
    archive_dir = files.qualify_path(spark, files.join(path, "archives"))
    capture_micros = (
        unix_micros(column(fetched_at).cast("timestamp")) if fetched_at else lit(None)
    )
    records = pages.select(
        column(key).cast("long").alias("id"),
        coalesce(capture_micros, lit(0)).cast("long").alias("micros"),
        normalized_text(url).alias("url"),
        coalesce(column(html).cast("binary"), lit(b"")).alias("payload"),
    ).withColumn("digest", sha1("payload"))

    dedup_candidates = records.where(
        (F.length("payload") >= min_revisit_bytes) & col("id").isNotNull()
    )
    original = F.max(struct("id", "micros", "url")).alias("original")
    originals_df = dedup_candidates.groupBy("digest").agg(
        original, F.min("id").alias("id")
    )
    records = lookup_join(
        records, originals_df.where("id < original.id").drop("id"), "digest"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in slices_by_bytes(batch["payload"])
        )
        rows = (row for chunk in chunks for row in chunk.to_pylist())
        members = (
            zlib.compress(_build_page_record(**row), compression_level, _GZIP_WBITS)
            for row in rows
        )
        for file_index, first_member in enumerate(members):
            stem = f"part-{TaskContext.get().partitionId():05d}-{file_index:04d}"
            yield pa.RecordBatch.from_pylist(
                [
                    _write_archive(
                        chain([first_member], members), archive_dir, stem, archive_bytes
                    )
                ]
            )

    manifest = records.mapInArrow(
        write_partition, "archive string, records long, bytes long"
    )
    return write_parquet(manifest, files.join(path, "manifest"))


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read one row per response or revisit record under ``path``, with its ``archive``, ``offset`` and ``length``.

    ``payload_bytes`` and ``payload_digest`` always describe the full payload. For revisit records, ``payload`` is
    null and ``refers_to`` is the page id of the response. A truncated or corrupt record fails the read.
    """
    prepare_workers(spark)
    archive_dir = files.qualify_path(spark, files.join(path, "archives"))
    archive_names = read_parquet(spark, files.join(path, "manifest")).select("archive")
    schema = _CAPTURE_WITH_PAYLOAD_SCHEMA if payloads else _CAPTURE_SCHEMA

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for name in (
            name for batch in batches for name in batch["archive"].to_pylist()
        ):
            fs, archive_path = _resolve_path(archive_dir, name)
            with fs.open_input_stream(
                archive_path, compression=None, buffer_size=_BUFFER_BYTES
            ) as stream:
                yield from _read_captures(stream, name, 0)

    num_partitions = min(max(archive_names.count(), 1), _MAX_TASKS)
    partitioned_df = archive_names.repartitionByRange(num_partitions, "archive")
    return partitioned_df.mapInArrow(
        lambda batches: _to_record_batches(read_partition(batches), schema),
        from_arrow_schema(schema),
    )


def fetch_records(captures: DataFrame, path: str) -> DataFrame:
    """Fetch records by ``archive`` and ``offset`` without a full scan, in the same format as ``read_archives``."""
    prepare_workers(captures.sparkSession)
    archive_dir = files.qualify_path(
        captures.sparkSession, files.join(path, "archives")
    )

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        locations = (location for batch in batches for location in batch.to_pylist())
        for name, archive_locations in groupby(
            locations, lambda location: location["archive"]
        ):
            fs, archive_path = _resolve_path(archive_dir, name)
            with fs.open_input_file(archive_path) as stream:
                for location in archive_locations:
                    stream.seek(location["offset"])
                    yield next(_read_captures(stream, name, location["offset"]))

    locations_df = (
        captures.select("archive", "offset")
        .dropna()
        .sortWithinPartitions("archive", "offset")
    )
    schema = _CAPTURE_WITH_PAYLOAD_SCHEMA
    return locations_df.mapInArrow(
        lambda batches: _to_record_batches(fetch_partition(batches), schema),
        from_arrow_schema(schema),
    )


def _resolve_path(directory: str, name: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        quote(re.sub("^s3a:", "s3:", files.join(directory, name)), safe=":/@")
    )


def _serialize_record(headers: dict[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return (
        "\r\n".join(
            ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def _record_identity(
    digest: str, id: int | None, micros: int, url: str
) -> tuple[str, str, str]:
    """Return a deterministic record id, date and target URI, so a revisit can recompute those of its response."""
    seconds, fraction = divmod(micros, 1_000_000)
    date = (
        datetime.fromtimestamp(seconds, UTC)
        .replace(microsecond=fraction, tzinfo=None)
        .isoformat()
        + "Z"
    )
    target_uri = _UNSAFE_IN_URL.sub(lambda match: quote(match[0]), url) or UNKNOWN_URL
    return (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{target_uri} {date} {id} {digest}').urn}>",
        date,
        target_uri,
    )


def _build_page_record(
    digest: str,
    id: int | None,
    micros: int,
    url: str,
    payload: bytes,
    original: dict | None,
) -> bytes:
    is_revisit = original is not None and id not in (None, original["id"])
    headers = {"WARC-Type": "revisit" if is_revisit else "response"}
    headers |= zip(
        ("WARC-Record-ID", "WARC-Date", "WARC-Target-URI"),
        _record_identity(digest, id, micros, url),
    )
    headers |= {"WARC-Page-ID": id, "WARC-Payload-Digest": f"sha1:{digest}"}
    if is_revisit:
        header_names = (
            "WARC-Refers-To",
            "WARC-Refers-To-Date",
            "WARC-Refers-To-Target-URI",
        )
        headers |= zip(header_names, _record_identity(digest, **original))
        headers |= {
            "WARC-Refers-To-Page-ID": original["id"],
            "WARC-Profile": REVISIT_PROFILE,
        }
    headers["Content-Type"] = "application/http; msgtype=response"
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    return _serialize_record(
        headers, http_headers if is_revisit else http_headers + payload
    )


def _build_warcinfo_record(stem: str) -> bytes:
    record_id, date, _ = _record_identity(stem, None, 0, "")
    headers = {"WARC-Type": "warcinfo", "WARC-Record-ID": record_id, "WARC-Date": date}
    block = b"software: tabselect\r\nformat: WARC File Format 1.1\r\n"
    return _serialize_record(
        headers | {"Content-Type": "application/warc-fields"}, block
    )


def _write_archive(
    members: Iterable[bytes], archive_dir: str, stem: str, target_bytes: int
) -> dict:
    """Write gzip members until the archive reaches ``target_bytes`` and return its manifest entry."""
    fs, dir_path = _resolve_path(archive_dir, "")
    fs.create_dir(dir_path)
    temp_path = files.unique_path(dir_path, "_draft")
    content_hash = hashlib.sha1()
    record_count = 0
    stream = fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    )
    try:
        with stream:
            bytes_written = stream.write(
                zlib.compress(
                    _build_warcinfo_record(files.join(archive_dir, stem)),
                    wbits=_GZIP_WBITS,
                )
            )
            for record_count, member in enumerate(members, 1):
                content_hash.update(member)
                bytes_written += stream.write(member)
                if bytes_written >= target_bytes:
                    break
    except BaseException:
        fs.delete_file(temp_path)
        raise
    name = f"{stem}-{content_hash.hexdigest()[:16]}.warc.gz"
    fs.move(temp_path, files.join(dir_path, name))
    return {"archive": name, "records": record_count, "bytes": bytes_written}


def _members(stream: BinaryIO) -> Iterator[tuple[int, bytes]]:
    """Yield the compressed length and decompressed content of each gzip member."""
    pending = stream.read(_READ_BYTES)
    while pending:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not pending:
                raise ValueError("the archive ends within a record")
            chunks.append(decompressor.decompress(pending))
            length += len(pending) - len(decompressor.unused_data)
            pending = decompressor.unused_data or stream.read(_READ_BYTES)
        yield length, b"".join(chunks)


def _split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC record or HTTP response into headers (with lowercase names) and body."""
    raw_headers, _, body = message.partition(b"\r\n\r\n")
    pairs = (line.partition(":") for line in raw_headers.decode().split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}, body


def _read_captures(stream: BinaryIO, archive: str, offset: int) -> Iterator[dict]:
    for length, record in _members(stream):
        headers, body = _split_message(record)
        if headers["warc-type"] in ("response", "revisit"):
            location = {"archive": archive, "offset": offset, "length": length}
            yield _parse_capture(
                headers, body[: int(headers["content-length"])]
            ) | location
        offset += length


def _parse_capture(headers: dict[str, str], block: bytes) -> dict:
    http_headers, payload = _split_message(block)
    digest = headers["warc-payload-digest"].removeprefix("sha1:")
    is_response = headers["warc-type"] == "response"
    if is_response and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(
            f"the payload of record {headers['warc-record-id']} does not match its digest"
        )
    page_id = headers.get("warc-page-id")
    refers_to = headers.get("warc-refers-to-page-id")
    return {
        "page_id": page_id and int(page_id),
        "url": headers["warc-target-uri"],
        "fetched_at": datetime.fromisoformat(headers["warc-date"]),
        "record_type": headers["warc-type"],
        "payload_digest": digest,
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["content-length"])
        ),
        "refers_to": refers_to and int(refers_to),
        "payload": payload if is_response else None,
    }


def _to_record_batches(
    captures: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for capture in captures:
        buffer.append(capture)
        buffered_bytes += len(capture["payload"] or b"") + _RECORD_OVERHEAD_BYTES
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
