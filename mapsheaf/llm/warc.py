"""Write web pages to WARC archives with payload deduplication, and read archives into a DataFrame."""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    length,
    make_valid_utf8,
    sha1,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from mapsheaf import runtime
from mapsheaf.llm import documents, warc_records
from mapsheaf.operators.joins import skew_aware_join
from mapsheaf.sources import storage
from mapsheaf.sources.publication import MOVES_SCHEMA, publishing

SUFFIX = ".warc.gz"
FILE_BYTES = 64 << 20
# The WARC 1.1 profile URI for a revisit whose payload is identical to that of an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BUFFER_BYTES = 4 << 20
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Append archives of about ``file_bytes`` each to ``output_dir``, with one record per (page_id, url, html) row.

    The payload is the UTF-8 encoded html, or empty if html is null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the smallest page_id (nulls last) is stored as a response and the others as revisits
    of it. Rows that tie for that ID are all responses. A null page_id or url omits the corresponding header field,
    and whitespace in a url is percent-encoded.

    The commit is all-or-nothing, and files from failed task attempts are never published.
    """
    capture_date = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with publishing(pages.sparkSession, output_dir) as publication:
        target = publication.folder
        staging = publication.staging

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                row for chunk in documents.chunks(batches) for row in chunk.to_pylist()
            )
            for members in _batch_by_size(
                (_serialize_page(row, capture_date) for row in rows), len, file_bytes
            ):
                name = uuid.uuid4().hex + SUFFIX
                storage.write(f"{staging}/{name}", *members)
                yield pa.record_batch(
                    {"source": [f"{staging}/{name}"], "target": [f"{target}/{name}"]}
                )

        publication.add(
            _mark_duplicate_payloads(pages, min_revisit_bytes).mapInArrow(
                write_partition, MOVES_SCHEMA
            )
        )


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Return one row per record of the ``.warc.gz`` files at ``path``, which may be a file, directory or glob pattern.

    The columns are file, offset, record_id, record_type, refers_to (a record_id), page_id, url, payload_digest (without
    the algorithm prefix), payload_bytes and, if ``payloads`` is true, payload. Missing fields are null. Each file is
    streamed by one task. A truncated record or digest mismatch fails the read with the file name and offset.
    """

    def iter_rows(file: str) -> Iterator[dict]:
        for offset, fields, payload in _read_records(file):
            yield {
                "file": file,
                "offset": offset,
                "record_id": fields.get("warc-record-id"),
                "record_type": fields.get("warc-type"),
                "refers_to": fields.get("warc-refers-to"),
                "page_id": int(fields["page-id"]) if "page-id" in fields else None,
                "url": fields.get("warc-target-uri"),
                "payload_digest": fields.get("warc-payload-digest", "").partition(":")[
                    2
                ]
                or None,
                "payload_bytes": len(payload),
                "payload": payload if payloads else b"",
            }

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for file in batch["path"].to_pylist()
            for row in iter_rows(file)
        )
        for row_batch in _batch_by_size(
            rows, lambda row: 1000 + len(row["payload"]), _BUFFER_BYTES
        ):
            yield pa.RecordBatch.from_pylist(row_batch, _RECORD_SCHEMA)

    runtime.ship_package(spark)
    records = _list_files(spark, path).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )
    return records if payloads else records.drop("payload")


def find_corrupt_archives(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per corrupt archive at ``path``, so that all can be found before a read fails on the first.

    The columns are file, ``n_sound`` (valid records before the first corrupt one) and ``damage`` (the error message).
    """

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch["path"].to_pylist()):
            n_valid = 0
            try:
                for _ in _read_records(file):
                    n_valid += 1
            except warc_records.CorruptArchiveError as error:
                yield pa.record_batch(
                    {"file": [file], "n_sound": [n_valid], "damage": [str(error)]}
                )

    runtime.ship_package(spark)
    return _list_files(spark, path).mapInArrow(
        verify_partition, "file string, n_sound bigint, damage string"
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload_bytes, payload and ``original_page_id`` from the response it refers to.

    All three are null if the response isn't in ``records``. Other records get a null ``original_page_id``.
    """
    records = runtime.checkpoint(records)
    payload_columns = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    is_revisit = col("record_type").eqNullSafe("revisit")
    non_revisits = records.where(~is_revisit)
    originals = non_revisits.selectExpr(
        "record_id AS refers_to", "page_id AS original_page_id", *payload_columns
    )
    revisits = records.where(is_revisit).drop(*payload_columns)
    resolved = skew_aware_join(
        revisits, originals.dropDuplicates(["refers_to"]), ["refers_to"], "left"
    )
    return non_revisits.unionByName(resolved, allowMissingColumns=True)


def _list_files(spark: SparkSession, path: str) -> DataFrame:
    # Only the paths are selected, so Spark lists the files and packs them into tasks by size, but doesn't open them.
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True)
        .load(path)
    )
    return files.select("path")


def _read_records(file: str) -> Iterator[warc_records.Record]:
    with storage.open_file(file) as stream:
        yield from warc_records.read(io.BufferedReader(stream, _BUFFER_BYTES), file)


def _mark_duplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its payload as ``text``, its ``digest`` and, for duplicates, the ``original`` page."""
    payload = documents.utf8_bytes("html")
    page_id = col("page_id").cast("bigint").alias("page_id")
    url = make_valid_utf8(col("url").cast("string"))
    rows = pages.select(
        page_id, url.alias("url"), payload.alias("text"), sha1(payload).alias("digest")
    )
    first_page = F.min(struct(isnull("page_id").alias("last"), "page_id", "url")).alias(
        "original"
    )
    by_digest = rows.where(length("text") >= min_revisit_bytes).groupBy("digest")
    originals = by_digest.agg(first_page, count("*").alias("n")).where("n > 1")
    return skew_aware_join(rows, originals.drop("n"), ["digest"], "left")


def _serialize_page(page: dict, capture_date: str) -> bytes:
    payload, original = page["text"], page["original"]
    is_revisit = original is not None and original["page_id"] != page["page_id"]
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page, page["digest"]),
        "WARC-Date": capture_date,
        "WARC-Target-URI": _escape_url(page["url"]),
        "WARC-Payload-Digest": warc_records.format_digest(
            bytes.fromhex(page["digest"])
        ),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if is_revisit:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(original, page["digest"])
        fields["WARC-Refers-To-Target-URI"] = _escape_url(original["url"])
        fields["WARC-Refers-To-Date"] = capture_date
    header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    return warc_records.serialize_record(
        fields, header if is_revisit else header + payload
    )


def _record_id(page: dict, digest: str) -> str:
    name = f"{page['url']} {page['page_id']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _escape_url(url: str | None) -> str | None:
    return url and _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), url)


def _batch_by_size(
    items: Iterator, size_fn: Callable[..., int], target_size: int
) -> Iterator[list]:
    """Group consecutive items into batches, yielding each batch once its total size reaches ``target_size``."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_fn(item)
        if size >= target_size:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
