"""Store web pages as WARC archives, deduplicating large payloads.

Records carry three non-standard fields: ``Page-ID``, ``Refers-To-Page-ID`` and
``Payload-Length``. The archive reader is in :mod:`taktwerk.llm.warc_chain`.
"""

import base64
import hashlib
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taktwerk.llm.batches import text_slices
from taktwerk.llm.columns import text_or_empty
from taktwerk.llm.warc_records import serialize_record
from taktwerk.operators.lookup import lookup
from taktwerk.runtime.filesystem import FileSystem, require_empty_folder
from taktwerk.runtime.task_files import atomic_output

# The standard WARC profile for revisits with an identical payload digest.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"

# Digests use the base32 alphabet, while Spark's ``conv`` uses base32hex.
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_BASE32HEX_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUV"


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    gzip_level: int | None = 1,
    captured_at: datetime | None = None,
) -> int:
    """Write one WARC record per ``page_id, url, html`` row and return the record count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is written as a response, and the others as revisits of it. Each task writes one file, which
    is overwritten on retry; ``gzip_level=None`` disables compression. The folder must be missing or
    empty. A ``_SUCCESS`` marker is written on completion.

    A null ``html`` is written as an empty payload, and a null ``url`` as ``about:blank``. A row
    with a null id is always a response. Duplicate rows produce duplicate records, so all rows with
    a payload's largest id are responses. Other columns are ignored. Empty input produces no archive
    files.
    """
    spark = pages.sparkSession
    folder = require_empty_folder(spark, folder)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    suffix = ".warc" if gzip_level is None else ".warc.gz"
    archive_id = uuid.uuid4()

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            page
            for batch in batches
            for row_slice in text_slices(batch["payload"], 4 << 20)
            for page in batch[row_slice].to_pylist()
        )
        if (first_row := next(rows, None)) is None:
            return
        filename = f"pages-{TaskContext.get().partitionId():06}{suffix}"
        n_records = 0
        with atomic_output(posixpath.join(folder, filename)) as stream:
            for n_records, page in enumerate(chain([first_row], rows), 1):
                stream.write(
                    serialize_record(*_build_record(page, date, archive_id), gzip_level)
                )
        yield pa.record_batch([[n_records]], ["n_records"])

    counts = _with_original_ids(pages, min_revisit_bytes).mapInArrow(
        write_partition, "n_records bigint"
    )
    n_records = counts.agg(F.sum("n_records")).collect()[0][0] or 0
    FileSystem(spark, folder).write_bytes(posixpath.join(folder, "_SUCCESS"), b"")
    return n_records


def records_to_pages(records: DataFrame) -> DataFrame:
    """Convert each response and revisit record from ``read_records`` into a page row.

    The columns are ``page_id, url, record_type, refers_to, payload, payload_bytes`` and
    ``payload_digest``, a hex-encoded SHA-1. For a response, the size and digest are computed from
    the payload. For a revisit, the payload is null and they are read from the header. Fields
    missing from records written by other tools are null.
    """
    fields = F.col("fields")
    is_response = fields["warc-type"] == "response"
    # Latin-1 is a single-byte encoding, so character offsets equal byte offsets in the block.
    header_end = F.instr(F.decode("block", "ISO-8859-1"), "\r\n\r\n")
    is_http = fields["content-type"].startswith("application/http") & (header_end > 0)
    payload = F.when(is_http, F.substr("block", header_end + 4)).otherwise(
        F.col("block")
    )
    pages = records.filter(fields["warc-type"].isin("response", "revisit")).select(
        fields["page-id"].try_cast("bigint").alias("page_id"),
        fields["warc-target-uri"].alias("url"),
        fields["warc-type"].alias("record_type"),
        fields["refers-to-page-id"].try_cast("bigint").alias("refers_to"),
        F.when(is_response, payload).alias("payload"),
        fields["payload-length"].try_cast("bigint").alias("payload_bytes"),
        _parse_digest(fields["warc-payload-digest"]).alias("payload_digest"),
    )
    return pages.withColumns(
        {
            "payload_bytes": F.coalesce(F.length("payload"), "payload_bytes"),
            "payload_digest": F.coalesce(F.sha1("payload"), "payload_digest"),
        }
    )


def resolve_revisits(pages: DataFrame) -> DataFrame:
    """Fill in each revisit's payload from the response with the same digest, if there is one."""
    is_revisit = F.col("record_type") == "revisit"
    responses = pages.filter(~is_revisit)
    revisits = pages.filter(is_revisit).drop("payload")
    revisit_digests = revisits.select("payload_digest").distinct()
    originals = lookup(responses, revisit_digests, ["payload_digest"], "inner")
    payloads = originals.groupBy("payload_digest").agg(
        F.min("payload").alias("payload")
    )
    return responses.unionByName(lookup(revisits, payloads, ["payload_digest"]))


def _with_original_ids(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``original``, the id of the page a row revisits. Groups by digest, not by payload."""
    rows = pages.select(
        F.col("page_id").cast("bigint"),
        F.coalesce(F.col("url").cast("string"), F.lit("about:blank")).alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    )
    # Deduplicate on SHA-256, because SHA-1 collisions can be crafted.
    rows = rows.withColumn("content", F.unhex(F.sha2("payload", 256)))
    duplicates = (
        rows.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("largest"), F.min("page_id").alias("smallest"))
        .filter("smallest < largest")
        .drop("smallest")
    )
    original_id = F.when(F.col("page_id") < F.col("largest"), F.col("largest")).alias(
        "original"
    )
    return lookup(rows, duplicates, ["content"]).select(
        "page_id", "url", "payload", original_id
    )


def _build_record(page: dict, date: str, archive_id: uuid.UUID) -> tuple[dict, bytes]:
    """Return the header fields and the content block for a page."""
    payload = page["payload"]
    original_id = page["original"]
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()

    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(archive_id, f'{page_id} {digest}').urn}>"

    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"].replace(" ", "%20"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
        "Payload-Length": len(payload),
    }
    http_header = _HTTP_HEADER_TEMPLATE.format(len(payload)).encode()
    if original_id is None:
        return fields, http_header + payload
    fields["WARC-Profile"] = _REVISIT_PROFILE
    fields["WARC-Refers-To"] = make_record_id(original_id)
    fields["Refers-To-Page-ID"] = original_id
    return fields, http_header


def _parse_digest(field: Column) -> Column:
    """Convert a base32 SHA-1 field to hex (8 characters per 10 hex digits); null otherwise."""
    digits = F.translate(
        F.substr(field, F.lit(6)), _BASE32_ALPHABET, _BASE32HEX_ALPHABET
    )
    parts = (
        F.lpad(F.conv(F.substring(digits, n, 8), 32, 16), 10, "0")
        for n in (1, 9, 17, 25)
    )
    return F.when(field.rlike(r"\Asha1:[A-Z2-7]{32}\z"), F.lower(F.concat(*parts)))
