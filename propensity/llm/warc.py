"""Read and write WARC 1.1 archives as DataFrames of payload chunks.

Each record is split into rows keyed by ``record_id`` and ``chunk_no``, with at most ``chunk_bytes``
of payload per row. The writer compresses incrementally and the reader decompresses and hashes
incrementally, so neither buffers a whole record, regardless of its size.
"""

from __future__ import annotations

import base64
import hashlib
import io
import string
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    greatest,
    length,
    lit,
    md5,
    regexp_replace,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from propensity.llm.files import create_file, new_folder, open_file
from propensity.llm.tables import join_results, utf8_bytes, map_batches
from propensity.runtime import materialize

CHUNK_BYTES = 1 << 16
MIN_REVISIT_BYTES = 1000
MAX_FILE_BYTES = 1 << 30
BATCH_BYTES = 4 << 20
MAX_LINE_BYTES = 1 << 24
GZIP_LEVEL = 3
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
CHUNK_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to_record": pa.string(),
        "chunk_no": pa.int64(),
        "is_last": pa.bool_(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "sha1_so_far": pa.string(),
        "is_intact": pa.bool_(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new or empty folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest ID is
    written as a response and the others as revisit records. A null html becomes an empty payload,
    a null url becomes ``about:blank``, and a null ID sorts lowest. Duplicate rows produce duplicate
    records. Other columns are ignored.

    Returns the ``file_name`` and ``n_records`` of each archive.
    """
    folder = new_folder(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_files, folder=folder, date=date, max_file_bytes=max_file_bytes
    )
    chunks = _split_into_chunks(_build_records(pages, min_revisit_bytes), chunk_bytes)
    return materialize(
        map_batches(chunks, write_partition, "file_name string, n_records long")
    )


def read_chunks(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Recursively read a folder's ``.warc`` and ``.warc.gz`` files into ``CHUNK_SCHEMA`` rows.

    Every record has at least one chunk. The payload of an HTTP message is its body.
    ``bytes_so_far`` and ``sha1_so_far`` are the running payload size and digest at the end of each
    chunk. On the last chunk of a response that declares a SHA-1, ``is_intact`` indicates whether
    the digest matches. A truncated or invalid archive fails the job.
    """
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": True}
    paths = (
        spark.read.format("binaryFile").options(**options).load(folder).select("path")
    )
    read_partition = partial(_read_files, chunk_bytes=chunk_bytes)
    return map_batches(paths, read_partition, from_arrow_schema(CHUNK_SCHEMA))


def summarize_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record, with its computed ``payload_bytes`` and ``payload_digest``.

    A revisit inherits both from the response it references, and ``refers_to`` holds that response's
    page ID. These columns are null if the response is missing from ``chunks``.
    """
    payload = struct(
        col("bytes_so_far").alias("payload_bytes"),
        col("sha1_so_far").alias("payload_digest"),
    )
    metadata_cols = ["record_id", "record_type", "page_id", "url", "is_intact"]
    records = materialize(
        chunks.where("is_last").select(
            *metadata_cols, "refers_to_record", payload.alias("payload")
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    responses = (
        records.where(~is_revisit)
        .groupBy(col("record_id").alias("key"))
        .agg(F.max("payload").alias("payload"), F.max("page_id").alias("refers_to"))
    )
    revisits = join_results(
        records.where(is_revisit), col("refers_to_record"), responses
    )
    resolved = records.where(~is_revisit).unionByName(
        revisits, allowMissingColumns=True
    )
    return resolved.select(*metadata_cols, "payload.*", "refers_to")


def _build_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build one record per page, with its ``stored`` payload and, for revisits, the ``original``."""
    page_id = col("page_id").cast("long")
    url = coalesce("url", lit("about:blank"))
    records = (
        pages.select(
            page_id.alias("page_id"),
            url.alias("url"),
            utf8_bytes("html").alias("payload"),
        )
        .withColumn("content", sha2("payload", 256))
        .withColumn("record_id", _record_id())
    )
    latest = F.max(struct("page_id", "record_id", "url"))
    originals = (
        records.where(length("payload") >= min_revisit_bytes)
        .groupBy(col("content").alias("key"))
        .agg(latest.alias("original"), F.count("*").alias("n"))
        .where(col("n") > 1)
        .drop("n")
    )
    is_revisit = col("original.record_id") != col("record_id")
    return join_results(records, col("content"), originals).select(
        "record_id",
        "page_id",
        "url",
        when(is_revisit, col("original")).alias("original"),
        length("payload").alias("payload_bytes"),
        unhex(F.sha1("payload")).alias("payload_sha1"),
        when(is_revisit, lit(b"")).otherwise(col("payload")).alias("stored"),
    )


def _record_id() -> Column:
    """Return a deterministic, name-based UUID so that task retries write the same records."""
    hex_digest = md5(concat_ws(" ", "content", "page_id", "url"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _split_into_chunks(records: DataFrame, chunk_bytes: int) -> DataFrame:
    """Explode records into chunks, which stay contiguous and ordered because no shuffle follows."""
    last_chunk_no = greatest(ceil(length("stored") / chunk_bytes) - 1, lit(0)).cast(
        "int"
    )
    data = substring("stored", col("chunk_no") * chunk_bytes + 1, lit(chunk_bytes))
    return (
        records.withColumn("chunk_no", explode(sequence(lit(0), last_chunk_no)))
        .withColumns({"is_last": col("chunk_no") == last_chunk_no, "data": data})
        .drop("stored")
    )


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, max_file_bytes: int
) -> Iterator[pa.RecordBatch]:
    slices = (
        batch.slice(start, 64)
        for batch in batches
        for start in range(0, len(batch), 64)
    )
    chunks = chain.from_iterable(map(pa.RecordBatch.to_pylist, slices))
    for file_index, file_start_chunk in enumerate(chunks):
        file_name = (
            f"part-{TaskContext.get().partitionId():05d}-{file_index:03d}.warc.gz"
        )
        record_count = 0
        with create_file(folder, file_name) as stream:
            for first_chunk in chain([file_start_chunk], chunks):
                _write_record(stream, first_chunk, chunks, date)
                record_count += 1
                if stream.tell() >= max_file_bytes:
                    break
        yield pa.record_batch({"file_name": [file_name], "n_records": [record_count]})


def _write_record(
    stream: BinaryIO, first_chunk: dict, chunks: Iterator[dict], date: str
) -> None:
    """Write a record as a separate gzip member, consuming its remaining chunks from ``chunks``."""
    compressor = zlib.compressobj(GZIP_LEVEL, wbits=16 + zlib.MAX_WBITS)
    stream.write(compressor.compress(_record_head(first_chunk, date)))
    for chunk in chain([first_chunk], chunks):
        stream.write(compressor.compress(chunk["data"]))
        if chunk["is_last"]:
            break
    stream.write(compressor.compress(b"\r\n\r\n") + compressor.flush())


def _record_head(record: dict, date: str) -> bytes:
    original = record["original"]
    http_header = HTTP_HEAD.format(record["payload_bytes"])
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": quote(record["url"], safe=string.punctuation),
        "WARC-Payload-Digest": _format_digest(record["payload_sha1"]),
        "Page-ID": record["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header)
        + (0 if original else record["payload_bytes"]),
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": quote(
                original["url"], safe=string.punctuation
            ),
            "WARC-Refers-To-Date": date,
        }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"WARC/1.1\r\n{lines}\r\n{http_header}".encode()


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _read_files(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        for chunk in _read_file(path, chunk_bytes):
            buffer.append(chunk)
            buffered_bytes += len(chunk["data"]) + 512
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, CHUNK_SCHEMA)
                buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, CHUNK_SCHEMA)


def _read_file(path: str, chunk_bytes: int) -> Iterator[dict]:
    with open_file(path) as raw:
        decompressed = (
            pa.CompressedInputStream(raw, "gzip") if path.endswith(".gz") else raw
        )
        stream = io.BufferedReader(decompressed, 1 << 20)
        try:
            while line := stream.readline(MAX_LINE_BYTES):
                if line.startswith(b"WARC/"):
                    yield from _read_record(stream, chunk_bytes)
                elif line.strip():
                    raise ValueError("a record should begin here")
        except (KeyError, OSError, ValueError) as error:
            raise ValueError(f"{path} is not a sound WARC file: {error}") from error


def _read_record(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    headers = _read_fields(stream)
    record = {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "page_id": int(headers["page-id"]) if "page-id" in headers else None,
        "url": headers.get("warc-target-uri"),
        "refers_to_record": headers.get("warc-refers-to"),
    }
    payload_bytes = int(headers["content-length"])
    if headers.get("content-type", "").startswith("application/http"):
        while line := stream.readline(min(payload_bytes, MAX_LINE_BYTES)):
            payload_bytes -= len(line)
            if not line.strip():
                break

    expected_digest = headers.get("warc-payload-digest", "").lower()
    should_verify = record["record_type"] == "response" and expected_digest.startswith(
        "sha1:"
    )
    digest = hashlib.sha1(usedforsecurity=False)
    bytes_read = 0
    for chunk_no in count():
        read_size = min(chunk_bytes, payload_bytes - bytes_read)
        data = stream.read(read_size)
        if len(data) != read_size:
            raise ValueError("it ends inside a record")
        digest.update(data)
        bytes_read += read_size
        chunk = record | {
            "chunk_no": chunk_no,
            "is_last": bytes_read == payload_bytes,
            "data": data,
        }
        chunk |= {"bytes_so_far": bytes_read, "sha1_so_far": digest.hexdigest()}
        if bytes_read == payload_bytes:
            encoded_digests = (
                _format_digest(digest.digest()).lower(),
                f"sha1:{digest.hexdigest()}",
            )
            yield chunk | {
                "is_intact": (
                    expected_digest in encoded_digests if should_verify else None
                )
            }
            return
        yield chunk


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse headers up to the next blank line, lowercasing names and joining folded lines."""
    headers, name = {}, ""
    while (
        line := stream.readline(MAX_LINE_BYTES).decode(errors="replace").rstrip("\r\n")
    ):
        if line[0] in " \t":
            headers[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            headers[name] = value.strip()
    return headers
