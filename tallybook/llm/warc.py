"""Write web pages to WARC 1.1 archives with payload deduplication, and read the archives back.

Each record is a separate gzip member, so it can be fetched by offset. Tasks stream the files through
PyArrow's file systems: shared mounts, HDFS, S3 and Google Cloud Storage.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import itertools
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    date_format,
    lit,
    make_valid_utf8,
    md5,
    sha1,
    struct,
    timestamp_add,
    unix_seconds,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallybook.llm.batches import SLICE_BYTES, Batches, slice_batches
from tallybook.llm.frames import skew_join_by_counts, stored
from tallybook.sources.folders import Folder

MANIFEST_SCHEMA = pa.schema(
    [("archive", pa.string()), ("n_records", pa.int64()), ("n_bytes", pa.int64())]
)
RECORD_SCHEMA = pa.schema(
    [
        ("archive", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
        ("record_type", pa.string()),
        ("url", pa.string()),
        ("captured_at", pa.string()),
        ("page_id", pa.string()),
        ("refers_to", pa.string()),
        ("payload_digest", pa.string()),
        ("payload_bytes", pa.string()),
        ("payload", pa.binary()),
    ]
)
# The standard WARC profile URI for a revisit record with an identical payload.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
UNKNOWN_URL = "about:blank"
UNKNOWN_TIME = "1970-01-01T00:00:00Z"
VISIBLE_ASCII = "".join(map(chr, range(33, 127)))
HEADER_TERMINATOR = b"\r\n\r\n"
READ_BUFFER_BYTES = 1 << 16
COMPRESSION_LEVEL = 3


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)


def _format_digest(digest: bytes) -> str:
    return "sha1:" + base64.b32encode(digest).decode()


def _serialize_record(page: dict) -> bytes:
    """Serialize a page as a response record or, if it is a duplicate, as a revisit with only the HTTP header."""
    capture = page["capture"]
    original = page["original"]
    payload = page["payload"]
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    block = http_header if original else http_header + payload
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{uuid.UUID(capture['name'], version=3).urn}>",
        "WARC-Date": capture["time"],
        "WARC-Target-URI": quote(capture["url"], VISIBLE_ASCII),
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": _format_digest(bytes.fromhex(page["digest"])),
        "WARC-Block-Digest": _format_digest(hashlib.sha1(block).digest()),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields["WARC-Profile"] = IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = f"<{uuid.UUID(original['name'], version=3).urn}>"
        fields["WARC-Refers-To-Target-URI"] = quote(original["url"], VISIBLE_ASCII)
        fields["WARC-Refers-To-Date"] = original["time"]
        fields["WARC-Refers-To-Page-ID"] = original["page_id"]
    header = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1" + header.encode() + HEADER_TERMINATOR + block + HEADER_TERMINATOR


def _write(batches: Batches, folder: str, archive_bytes: int) -> Batches:
    pages = (
        page
        for batch in slice_batches(batches, "payload")
        for page in batch.to_pylist()
    )
    for first_page in pages:
        archive = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        filesystem, path = _resolve_filesystem(archive)
        n_records = n_bytes = 0
        with filesystem.open_output_stream(
            path, compression=None, buffer_size=SLICE_BYTES
        ) as output:
            for page in itertools.chain([first_page], pages):
                n_bytes += output.write(
                    gzip.compress(_serialize_record(page), COMPRESSION_LEVEL, mtime=0)
                )
                n_records += 1
                if n_bytes >= archive_bytes:
                    break
        yield pa.record_batch(
            [[archive], [n_records], [n_bytes]], schema=MANIFEST_SCHEMA
        )


def format_utc_timestamp(timestamp: Column, pattern: str) -> Column:
    """Format a timestamp in UTC, regardless of the session time zone."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return date_format(timestamp_add("SECOND", unix_seconds(timestamp), epoch), pattern)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: Column | None = None,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per page to archives of about ``archive_bytes`` in a new ``folder``, and return the manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ``page_id`` becomes the
    response record and the rest become revisits. Rows tied on that id are all responses, and null ids sort lowest.
    A null ``html`` is written as an empty payload, a null ``url`` as about:blank, and a missing ``captured_at`` as
    the Unix epoch. Spaces, control and non-ASCII characters in a URL are percent-encoded.

    Each task attempt writes its own files. Only those listed in the manifest, which Spark commits to the
    ``manifest`` subfolder, are valid, so an executor failure cannot drop or duplicate records. Empty input
    produces an empty manifest.
    """
    spark = pages.sparkSession
    time = lit(None) if captured_at is None else captured_at
    time = coalesce(
        format_utc_timestamp(time.cast("timestamp"), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        lit(UNKNOWN_TIME),
    )
    record_id = md5(concat_ws(" ", "page_id", "url", "time", "digest"))
    captures = (
        pages.select(
            "page_id",
            make_valid_utf8(coalesce("url", lit(UNKNOWN_URL))).alias("url"),
            time.alias("time"),
            coalesce("html", lit("")).cast("binary").alias("payload"),
        )
        .withColumn("digest", sha1("payload"))
        .select(
            "payload",
            "digest",
            struct("page_id", "time", "url", record_id.alias("name")).alias("capture"),
        )
    )
    duplicates = (
        captures.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("capture").alias("original"), count("*").alias("n_rows"))
        .where("n_rows > 1")
    )
    records = skew_join_by_counts(
        captures, stored(duplicates), "digest", spread_by="capture", how="left"
    ).withColumn(
        "original",
        when(
            ~col("capture.page_id").eqNullSafe(col("original.page_id")), col("original")
        ),
    )
    write_partition = partial(
        _write, folder=Folder(spark, folder).uri(), archive_bytes=archive_bytes
    )
    records.mapInArrow(
        write_partition, from_arrow_schema(MANIFEST_SCHEMA)
    ).write.parquet(f"{folder}/manifest")
    return list_archives(spark, folder)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest committed by ``write_archives``: each ``archive`` with its ``n_records`` and ``n_bytes``."""
    return spark.read.schema(from_arrow_schema(MANIFEST_SCHEMA)).parquet(
        f"{folder}/manifest"
    )


def _iter_gzip_members(archive: str) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member in a file."""
    filesystem, path = _resolve_filesystem(archive)
    with filesystem.open_input_stream(
        path, compression=None, buffer_size=SLICE_BYTES
    ) as stream:
        offset, pending = 0, stream.read(READ_BUFFER_BYTES)
        while pending:
            decompressor, chunks, length = (
                zlib.decompressobj(zlib.MAX_WBITS | 16),
                [],
                0,
            )
            while not decompressor.eof:
                if not pending:
                    raise ValueError(
                        f"{archive} breaks off in the record at offset {offset}"
                    )
                chunks.append(decompressor.decompress(pending))
                length += len(pending) - len(decompressor.unused_data)
                pending = decompressor.unused_data or stream.read(READ_BUFFER_BYTES)
            yield offset, length, b"".join(chunks)
            offset += length


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(HEADER_TERMINATOR)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _parse_record(archive: str, offset: int, length: int, content: bytes) -> dict:
    fields, body = _split_header(content)
    if not content.startswith(b"WARC/") or fields.get("content-length") != str(
        len(body) - len(HEADER_TERMINATOR)
    ):
        raise ValueError(f"{archive} has no single whole record at offset {offset}")
    block = body[: -len(HEADER_TERMINATOR)]
    http_headers, payload = (
        _split_header(block) if block.startswith(b"HTTP/") else ({}, block)
    )
    digest = hashlib.sha1(payload).hexdigest()
    size = str(len(payload))
    if fields.get("warc-type") == "revisit":
        raw_digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
        digest = (
            base64.b32decode(raw_digest, casefold=True).hex()
            if len(raw_digest) == 32
            else raw_digest.lower() or None
        )
        size = http_headers.get("content-length")
        payload = None
    field_names = (
        "warc-type",
        "warc-target-uri",
        "warc-date",
        "warc-page-id",
        "warc-refers-to-page-id",
    )
    return dict(
        zip(
            RECORD_SCHEMA.names,
            (
                archive,
                offset,
                length,
                *map(fields.get, field_names),
                digest,
                size,
                payload,
            ),
        )
    )


def _read_record_batches(batches: Batches, schema: pa.Schema) -> Batches:
    records, buffered_bytes = [], 0
    for archive in (
        archive for batch in batches for archive in batch["archive"].to_pylist()
    ):
        for offset, length, content in _iter_gzip_members(archive):
            records.append(_parse_record(archive, offset, length, content))
            buffered_bytes += len(content)
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(records, schema)
                records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, schema)


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Read the files in the ``archive`` column into one row per record, with the columns of ``RECORD_SCHEMA``.

    A response's digest and size are computed from its payload; a revisit has the original payload's digest and
    size, and a null payload. Missing fields are null. Duplicate paths are read once, and a corrupt file fails the
    job. If ``payloads`` is false, the ``payload`` column is omitted.
    """
    schema = (
        RECORD_SCHEMA
        if payloads
        else RECORD_SCHEMA.remove(RECORD_SCHEMA.get_field_index("payload"))
    )
    paths = archives.select("archive").dropna().distinct()
    partitioned_paths = paths.repartition(max(1, paths.count()))
    records = partitioned_paths.mapInArrow(
        partial(_read_record_batches, schema=schema), from_arrow_schema(schema)
    )
    column_types = {
        "captured_at": "timestamp",
        "page_id": "bigint",
        "refers_to": "bigint",
        "payload_bytes": "bigint",
    }
    return records.withColumns(
        {
            name: col(name).try_cast(data_type)
            for name, data_type in column_types.items()
        }
    )
