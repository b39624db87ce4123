"""Write pages to WARC archives, and read archives in splits of any size.

Each record is a separate gzip member, as is standard for web crawls. Tasks open files through
Arrow's file system API, so the directory can be on a shared file system, HDFS or an object store.
"""

import base64
import hashlib
import io
import itertools
import math
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cartload.llm.text import slice_batches
from cartload.llm.warc_records import (
    CorruptArchiveError,
    Record,
    encode_record,
    records_in_range,
    split_message,
)
from cartload.operators.skew import broadcast_if_small, lookup_join
from cartload.session import MAX_TASKS
from cartload.sources import files
from cartload.workspace import scratch_scope, staged

# The WARC 1.1 profile URI for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
DEFAULT_URL = "about:blank"

BUFFER_BYTES = 1 << 20
BATCH_BYTES = 4 << 20

RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)


@scratch_scope()
def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured: datetime | None = None,
) -> int:
    """Write one WARC record per page to a new directory and return the record count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as a response, and its duplicates as revisit records that refer to it. All other pages
    are written as responses, including those with a null id.

    Only the ``page_id``, ``url`` and ``html`` columns are used. A null ``html`` is treated as
    empty, a null ``url`` becomes ``about:blank``, and control characters in URLs are
    percent-encoded. Duplicate rows each get a record. Pages are never truncated, and an empty
    DataFrame produces an empty directory.

    Each task writes a hidden file and renames it on completion, so retries cannot duplicate records.
    """
    spark = pages.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    uri = files.qualify_path(spark, folder)
    file_system, path = _resolve_path(uri)
    file_system.create_dir(path)
    date = (
        (captured or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    payloads = pages.select("page_id", "url", payload).withColumn(
        "version", F.xxhash64("payload")
    )
    revisits = _find_revisits(
        payloads.where(F.octet_length("payload") >= min_revisit_bytes)
    )
    records = payloads.join(
        broadcast_if_small(revisits, revisits.count()), ["page_id", "version"], "left"
    )
    record_counts = records.mapInArrow(
        lambda batches: _write_file(batches, uri, date), "records long"
    )
    return record_counts.agg(F.sum("records")).first()[0] or 0


def read_archives(
    spark: SparkSession, path: str, split_bytes: int = 8 << 20
) -> DataFrame:
    """Read all WARC records at ``path`` as ``RECORD_SCHEMA`` plus ``page_id`` and ``refers_to``.

    Files are divided into splits of ``split_bytes`` regardless of record boundaries. Each task
    scans its split for the gzip magic bytes, decodes each candidate to confirm that a record starts
    there, and reads all records that start within the split.

    ``payload`` is the record content without its HTTP headers. Revisit records have a null payload
    and take ``payload_bytes`` and ``payload_digest`` (hex SHA-1) from their headers. ``page_id``
    and ``refers_to`` are null unless the file was written by ``write_archives``. Empty files and
    directories produce no rows. A corrupt file fails the job with its path and the byte offset.
    """
    listing = spark.read.format("binaryFile").load(path).select("path", "length")
    num_files, total_bytes = listing.agg(
        F.count("*"), F.coalesce(F.sum("length"), F.lit(0))
    ).first()
    cores = spark.sparkContext.defaultParallelism
    num_tasks = min(
        max(math.ceil(total_bytes / split_bytes), min(num_files, cores), 1), MAX_TASKS
    )

    starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    splits = listing.where(F.col("length") > 0).withColumn("start", F.explode(starts))
    splits = splits.withColumn("end", F.least(F.col("start") + split_bytes, "length"))
    records = splits.repartition(num_tasks).mapInArrow(
        _read_splits, from_arrow_schema(RECORD_SCHEMA)
    )
    id_headers = {"page_id": "page-id", "refers_to": "refers-to-page-id"}
    return records.withColumns(
        {
            name: records.headers[id_headers[name]].try_cast("long")
            for name in id_headers
        }
    )


def _resolve_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path, which is not percent-encoded, to an Arrow file system and path."""
    return FileSystem.from_uri(quote(uri, safe="/:@"))


def _find_revisits(payloads: DataFrame) -> DataFrame:
    """Find duplicate pages, with ``refers_to`` set to the largest page id sharing their payload."""
    digests = staged(
        payloads.select("page_id", "version", F.sha2("payload", 256).alias("digest"))
    )
    groups = digests.groupBy("digest").agg(
        F.max("page_id").alias("refers_to"), F.count("*").alias("n")
    )
    duplicates = lookup_join(digests, groups.where(F.col("n") > 1), ["digest"])
    revisits = duplicates.where(F.col("page_id") < F.col("refers_to"))
    return staged(revisits.select("page_id", "version", "refers_to").distinct())


def _write_file(
    batches: Iterator[pa.RecordBatch], uri: str, date: str
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in slice_batches(batches, "payload")
        for page in batch.to_pylist()
    )
    if (first_page := next(pages, None)) is None:
        return
    file_system, output_dir = _resolve_path(uri)
    temp_path = f"{output_dir}/_unfinished-{uuid.uuid4().hex}"
    count = 0
    with file_system.open_output_stream(temp_path, None, BUFFER_BYTES) as file:
        for page in itertools.chain([first_page], pages):
            file.write(_encode_page(page, date))
            count += 1
    file_system.move(
        temp_path, f"{output_dir}/part-{TaskContext.get().partitionId():06}.warc.gz"
    )
    yield pa.record_batch({"records": [count]})


def _encode_page(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original_id = page["refers_to"]
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    url = re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"] or DEFAULT_URL
    )

    def make_record_id(page_id: int | None) -> str:
        name = f"{url if page_id is None else page_id} {digest}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    headers = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if original_id is None:
        return encode_record(headers, HTTP_HEADER_TEMPLATE % len(payload) + payload)
    headers["WARC-Profile"] = REVISIT_PROFILE
    headers["WARC-Refers-To"] = make_record_id(original_id)
    headers["Refers-To-Page-ID"] = original_id
    return encode_record(headers, HTTP_HEADER_TEMPLATE % len(payload))


def _read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        for record in _read_split(**split):
            rows.append({"path": split["path"], **_record_to_row(record)})
            buffered_bytes += len(record.block) + record.end - record.offset
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _read_split(path: str, length: int, start: int, end: int) -> Iterator[Record]:
    file_system, file_path = _resolve_path(path)
    with io.BufferedReader(
        file_system.open_input_file(file_path), BUFFER_BYTES
    ) as file:
        try:
            yield from records_in_range(file, start, end, length)
        except CorruptArchiveError as error:
            raise CorruptArchiveError(f"{path}: {error}") from error


def _record_to_row(record: Record) -> dict:
    headers = record.headers
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        split_message(record.block) if is_http else ({}, record.block)
    )
    if headers.get("warc-type") == "revisit":
        length = http_headers.get("content-length", "")
        size = int(length) if re.fullmatch(r"\d{1,18}", length) else None
        payload = None
        digest = _hex_digest(headers.get("warc-payload-digest", ""))
    else:
        size = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
    return {
        "offset": record.offset,
        "record_type": headers.get("warc-type"),
        "url": headers.get("warc-target-uri"),
        "headers": headers,
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
    }


def _hex_digest(header_value: str) -> str | None:
    """Normalise a SHA-1 digest header to hex. Crawlers write it in either Base32 or hex."""
    match = re.fullmatch(
        r"sha1:(?:([a-z2-7]{32})|([0-9a-f]{40}))", header_value.lower()
    )
    return match and (match[2] or base64.b32decode(match[1].upper()).hex())
