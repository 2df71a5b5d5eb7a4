"""WARC archives in which repeated pages are revisit records.

Page headers are dealt out by payload digest.  Of equal payloads one page is written
whole, as a response; the others become revisit records that refer to it.  Every
record gets fresh headers, so the archives hold no trace of an earlier crawl file.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.storage import new_folder

LINE = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Smaller payloads are cheaper to repeat than to refer to.
LEAST_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 16 << 20


def _record_id(page_id: Column, url: Column) -> Column:
    """A URN in UUID form that depends on the page alone, so that reruns agree."""
    digest = F.md5(F.concat_ws(" ", page_id.cast("string"), F.when(page_id.isNull(), url)))
    return F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")


def _uri(url: Column) -> Column:
    """The URL without white space and control characters, which would end its header line."""
    return F.coalesce(F.regexp_replace(url, r"[\x00-\x20\x7F]+", "%20"), F.lit("urn:unknown"))


def _lines(*fields: tuple[str, Column | str]) -> Column:
    """Header lines; a field without a value is left out."""
    return F.concat(*[F.coalesce(F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str)
                                          else value.cast("string"), F.lit(LINE)), F.lit("")) for name, value in fields])


def with_originals(pages: DataFrame) -> DataFrame:
    """Add to ``page_id``, ``url`` and ``html`` the digest, size and original of each payload.

    ``original`` holds the ``page_id`` and ``url`` of the page with the largest id among equal
    payloads of at least ``LEAST_REVISIT_BYTES``, and is null for that page itself, for smaller
    payloads and where no equal page has an id.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumns({
        "payload_digest": F.sha1("html"), "payload_bytes": F.octet_length("html").cast("long")})
    originals = (pages.where(F.col("payload_bytes") >= LEAST_REVISIT_BYTES).groupBy("payload_digest")
                 .agg(F.count(F.lit(1)).alias("pages"), F.max(F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url")))
                      .alias("original")).where("pages > 1").drop("pages"))
    found = pages.join(originals, "payload_digest", "left")
    same = F.col("original.page_id").eqNullSafe(F.col("page_id"))
    return found.withColumn("original", F.when(~same, F.col("original")))


def write_archives(pages: DataFrame, folder: str, date: datetime | None = None) -> None:
    """Write one record per row of ``pages`` to new gzip-compressed WARC files in ``folder``.

    ``date`` stamps all records (now by default).  A null html is an empty payload, a null
    url is written as ``urn:unknown``.  Rows that repeat a page id with an equal payload are
    all responses or all revisits.  Files hold about ``ARCHIVE_BYTES`` before compression.
    """
    when = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    size = pages.agg(F.avg(F.octet_length("html")).alias("mean")).first().mean or 0
    original, revisit = F.col("original"), F.col("original").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}"),
                    _lines(("Content-Length", F.col("payload_bytes"))), F.lit(LINE))
    block_bytes = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    header = F.concat(F.lit(f"WARC/1.1{LINE}"), _lines(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", _record_id(F.col("page_id"), F.col("url"))),
        ("WARC-Date", when),
        ("WARC-Target-URI", _uri(F.col("url"))),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        ("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        ("WARC-Refers-To", F.when(revisit, _record_id(original.page_id, original.url))),
        ("WARC-Refers-To-Target-URI", F.when(revisit, _uri(original.url))),
        ("WARC-Refers-To-Date", F.when(revisit, when)),
        ("Page-ID", F.col("page_id")),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", block_bytes)), F.lit(LINE))
    record = F.concat(header, http, F.when(revisit, "").otherwise(F.col("html")))
    # The text sink ends every value with the separator, which is what ends a WARC record.
    (with_originals(pages).select(record.alias("record")).write
     .option("lineSep", LINE * 2).option("compression", "gzip").option("maxRecordsPerFile", int(ARCHIVE_BYTES / (size + 1000)) + 1).text(folder))


def parse_records(raw: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, by lower-case name, and block of each record."""
    at = 0
    while at < len(raw):
        end = raw.index(b"\r\n\r\n", at)
        version, *lines = raw[at:end].decode().split(LINE)
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        block = end + 4
        at = block + int(fields["content-length"]) + 4
        yield fields, raw[block:at - 4]


def read_archives(spark: SparkSession, folder: str, with_payload: bool = False) -> DataFrame:
    """One row per record: ids, type, URL, and size and digest of the full payload.

    For a response both are taken from the payload itself, and ``payload`` has it if asked
    for; a revisit has them in its headers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                for fields, block in parse_records(gzip.decompress(content.as_buffer())):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    whole = fields["warc-type"] == "response"
                    rows.append({
                        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
                        "record_id": fields["warc-record-id"], "record_type": fields["warc-type"],
                        "url": fields["warc-target-uri"], "refers_to_record": fields.get("warc-refers-to"),
                        "payload_bytes": len(payload) if whole else int(head.lower().rpartition(b"content-length:")[2]),
                        "payload_digest": (hashlib.sha1(payload).hexdigest() if whole
                                           else fields["warc-payload-digest"].partition(":")[2]),
                        "payload": payload if whole and with_payload else None})
                    held += len(payload) if with_payload else 200
                    if held > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("page_id", pa.int64()), ("record_id", pa.string()), ("record_type", pa.string()),
                        ("url", pa.string()), ("refers_to_record", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("payload", pa.binary())])
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
             .where("length > 0").select("content"))
    return files.mapInArrow(read, "page_id long, record_id string, record_type string, url string, "
                                  "refers_to_record string, payload_bytes long, payload_digest string, payload binary")


def resolved(records: DataFrame) -> DataFrame:
    """Join revisit records to the responses that they refer to, adding ``refers_to``, their page id."""
    responses = records.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to_record"), F.col("page_id").alias("refers_to")).distinct()
    return records.join(responses, "refers_to_record", "left")


def archive_report(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to archives, read them back, and tell how each page was stored."""
    folder = new_folder(pages.sparkSession, "archives")
    write_archives(pages, folder)
    return resolved(read_archives(pages.sparkSession, folder)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
