"""Read and write web archives (WARC 1.1) that deduplicate payloads using revisit records.

Only headers are shuffled to find the original of each payload. Each record is then written with
new headers as a separate gzip member. Readers join revisits to their responses.
"""

import base64
import gzip
import hashlib
import io
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    sha1,
    struct,
    unhex,
)

from statloom.llm.batches import (
    SLICE_BYTES,
    Batches,
    Columns,
    map_batches,
    slice_batches,
)
from statloom.llm.files import create_folder, open_file, published
from statloom.operators.joins import attach

_RECORD_SCHEMA = """record_id string, record_type string, page_id long, url string, captured_at string,
    payload_digest string, refers_to_record string, payload_bytes long, payload binary"""
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_NO_URL = "about:invalid"


def write_deduplicated(
    pages: DataFrame,
    folder: str,
    payload: str = "html",
    min_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = 2**28,
) -> None:
    """Write one record per row (``page_id``, ``url``, text or binary payload) to a new folder.

    Among identical payloads of at least ``min_bytes``, the row with the largest page id (then URL)
    becomes the response and the rest become revisits. Null payloads are treated as empty, and null
    ids sort lowest. A duplicate with the original's id and URL is written as the same response
    again. Spaces, control and non-ASCII characters in URLs are percent-encoded. Other columns are
    ignored, and empty input leaves the folder empty. Files roll over on reaching ``file_bytes``.
    """
    folder = create_folder(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    content = coalesce(col(payload).cast("binary"), lit(b""))
    capture = struct(col("page_id").cast("long").alias("page_id"), col("url"))
    records = pages.select(
        capture.alias("capture"),
        content.alias("payload"),
        unhex(sha1(content)).alias("digest"),
    )
    originals = (
        records.where(length("payload") >= min_bytes)
        .groupBy("digest")
        .agg(F.max("capture").alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
        .drop("copies")
    )

    def write_partition(batches: Batches) -> Iterator[Columns]:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in slice_batches(batches, "payload")
        )
        members = (
            gzip.compress(_serialize_record(date, **row), compresslevel=4, mtime=0)
            for row in rows
        )
        for file_index, first_member in enumerate(members):
            path = f"{folder}/pages-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz"
            with published(path) as file:
                bytes_written = file.write(first_member)
                while bytes_written < file_bytes and (member := next(members, None)):
                    bytes_written += file.write(member)
            yield {"path": [path]}

    paths = map_batches(
        attach(records, originals, ["digest"]), write_partition, "path string"
    )
    paths.write.format("noop").mode("append").save()


def read_records(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read response and revisit records from a folder's ``.warc`` and ``.warc.gz`` files.

    Files are streamed one record at a time. A response's ``payload_digest`` (base32 SHA-1) and
    ``payload_bytes`` are computed from the bytes read; a revisit has only its header's digest.
    If ``payloads`` is false, ``payload`` is null. A corrupt or truncated file raises an error.
    """

    def read_partition(batches: Batches) -> Iterator[Columns]:
        rows, buffered_bytes = [], 0
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            for headers, block in _iter_records(path):
                if headers.get("warc-type") in ("response", "revisit"):
                    rows.append(_row(headers, block, payloads))
                    buffered_bytes += len(block) + 256
                if buffered_bytes >= 8 * SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    return map_batches(
        reader.load(folder).select("path"), read_partition, _RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Populate each revisit with its response's payload, size and page id (as ``refers_to``).

    Revisits are joined on digest and referenced record id, or on digest alone if they have no
    reference. Unmatched revisits keep nulls. ``records`` is scanned more than once.
    """
    is_revisit = col("record_type") == "revisit"
    join_keys = ["payload_digest", "refers_to_record"]
    refs = records.where(is_revisit).select(*join_keys).distinct()
    candidates = records.where(~is_revisit).withColumn(
        "refers_to_record", explode(array("record_id", lit(None)))
    )
    original = F.max(struct("page_id", "payload_bytes", "payload")).alias("original")
    originals = (
        attach(candidates, refs, join_keys, "left_semi")
        .groupBy(*join_keys)
        .agg(original)
    )
    revisits = attach(records.where(is_revisit), originals, join_keys).withColumns(
        {
            "payload_bytes": col("original.payload_bytes"),
            "payload": col("original.payload"),
            "refers_to": col("original.page_id"),
        }
    )
    responses = records.where(~is_revisit).withColumn(
        "refers_to", lit(None).cast("long")
    )
    return responses.unionByName(revisits.drop("original"))


def _serialize_record(
    date: str, capture: dict, payload: bytes, digest: bytes, original: dict | None
) -> bytes:
    is_revisit = original not in (None, capture)
    block = _HTTP_HEAD.format(len(payload)).encode() + (b"" if is_revisit else payload)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(capture, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(capture),
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": f"sha1:{_base32(digest)}",
        "WARC-Block-Digest": f"sha1:{_base32(hashlib.sha1(block).digest())}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _record_id(capture: dict, digest: bytes) -> str:
    """Build a deterministic id, so a revisit can reference a record written by another task."""
    name = repr((capture["page_id"], capture["url"], digest.hex()))
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(capture: dict) -> str:
    return (
        _NO_URL
        if capture["url"] is None
        else quote(capture["url"], safe=string.punctuation)
    )


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _iter_records(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    with open_file(path) as file:
        decompressed = (
            pa.CompressedInputStream(file, "gzip") if path.endswith(".gz") else file
        )
        stream = io.BufferedReader(decompressed, SLICE_BYTES)
        for line in filter(bytes.strip, stream):
            if not line.startswith(b"WARC/"):
                raise ValueError(f"{path} has no record where one should start")
            headers = _read_headers(stream)
            block = stream.read(int(headers.get("content-length") or 0))
            if stream.read(4) != b"\r\n\r\n":
                raise ValueError(f"{path} has a record that is cut off")
            yield headers, block


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    """Parse headers up to the next empty line into a dict keyed by lowercase name."""
    headers, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t":
            headers[name] = f"{headers.get(name, '')} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            headers[name] = value.strip()
    return headers


def _row(
    headers: dict[str, str], block: bytes, keep_payload: bool
) -> dict[str, object]:
    page_id = headers.get("warc-page-id", "")
    url = headers.get("warc-target-uri")
    row = {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers["warc-type"],
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        "url": None if url == _NO_URL else url,
        "captured_at": headers.get("warc-date"),
        "payload_digest": headers.get("warc-payload-digest", "")
        .rpartition(":")[2]
        .upper(),
        "refers_to_record": headers.get("warc-refers-to"),
        "payload_bytes": None,
        "payload": None,
    }
    if row["record_type"] == "response":
        is_http = headers.get("content-type", "").startswith("application/http")
        payload = block.partition(b"\r\n\r\n")[2] if is_http else block
        row["payload_digest"] = _base32(hashlib.sha1(payload).digest())
        row["payload_bytes"] = len(payload)
        row["payload"] = payload if keep_payload else None
    return row
