"""Web archives (WARC): write captures, read them back, assemble transactions.

A capture is written as a request, a response and a metadata record. Pages
whose payload another page already stores get a short revisit record instead of
the response. Reading parses records by their declared lengths, joins those of
one capture through ``WARC-Concurrent-To`` and gives one nested row for each.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.url_reputation import url_host, url_path
from riskloom.session import work_path

#: Payloads under this size are stored again rather than referred to.
LEAST_REVISIT = 1000
#: Captures per archive file. A reader holds one file at a time.
FILE_CAPTURES = 1000
CAPTURE_DATE = "2024-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "type string, record_id string, concurrent_to string, refers_to string, uri string, payload_bytes long, payload_digest string, fields string, payload binary"


def _lines(*lines: Column | str) -> Column:
    """Lines joined by CRLF, with an empty one after them."""
    return F.concat_ws("\r\n", *[F.lit(x) if isinstance(x, str) else x for x in lines], F.lit("\r\n"))


def _field(name: str, value: Column) -> Column:
    """A header line; null, and so left out, without a value. Line breaks in a value become spaces."""
    return F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]+", " "))


def _record(kind: Column | str, record_id: Column, content_type: str, block: Column, *more: Column) -> Column:
    kind = F.lit(kind) if isinstance(kind, str) else kind
    head = _lines(
        "WARC/1.1",
        _field("WARC-Type", kind),
        _field("WARC-Record-ID", record_id),
        f"WARC-Date: {CAPTURE_DATE}",
        _field("WARC-Target-URI", F.col("uri")),
        *more,
        f"Content-Type: {content_type}",
        _field("Content-Length", F.octet_length(block).cast("string")),
    )
    return F.concat(head, block)


def _record_id(*parts: Column | str) -> Column:
    """An identifier made from a hash, so that a lost task writes the same one again."""
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(F.md5(F.concat_ws("-", *parts)), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def write_archives(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> None:
    """Write a capture per row of ``pages`` to gzipped archive files below ``path``.

    Of the captures with equal payloads of ``LEAST_REVISIT`` bytes or more, the
    one with the largest id stores the payload. A null payload is empty, a null
    url is left out. Rows that repeat an id are captures of their own.
    """
    payload = F.coalesce(F.col(html_column), F.lit(""))
    rows = pages.select(
        F.col(id_column).alias("page_id"),
        F.monotonically_increasing_id().alias("row"),
        F.col(url_column).alias("uri"),
        payload.alias("payload"),
        F.octet_length(payload).alias("size"),
        F.sha1(payload.cast("binary")).alias("digest"),
    ).withColumn("check", F.xxhash64("payload"))
    key = ["digest", "check", "size"]
    first = (
        rows.where(F.col("size") >= LEAST_REVISIT)
        .groupBy(*key)
        .agg(F.max(F.struct("page_id", "row")).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    rows = rows.join(first, key, "left")
    this, that = (_record_id(F.lit("response"), F.col(f"{x}page_id"), F.col(f"{x}row")) for x in ("", "first."))
    revisit = F.col("first").isNotNull() & (F.col("first.row") != F.col("row"))
    response_head = _lines("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", _field("Content-Length", F.col("size").cast("string")))
    together = _field("WARC-Concurrent-To", this)
    records = [
        _record(
            "request",
            _record_id(F.lit("request"), "page_id", "row"),
            "application/http; msgtype=request",
            _lines(F.concat(F.lit("GET "), F.coalesce(F.nullif(url_path(F.col("uri")), F.lit("")), F.lit("/")), F.lit(" HTTP/1.1")), _field("Host", url_host(F.col("uri")))),
            together,
        ),
        _record(
            F.when(revisit, "revisit").otherwise("response"),
            this,
            "application/http; msgtype=response",
            F.when(revisit, response_head).otherwise(F.concat(response_head, "payload")),
            _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
            F.when(revisit, _field("WARC-Refers-To", that)),
            F.when(revisit, f"WARC-Profile: {PROFILE}"),
        ),
        _record(
            "metadata",
            _record_id(F.lit("metadata"), "page_id", "row"),
            "application/warc-fields",
            F.coalesce(_field("page_id", F.col("page_id").cast("string")), F.lit("")),
            together,
        ),
    ]
    # The writer's line separator is the two line breaks that end each record.
    rows.select(F.explode(F.array(*records)).alias("value")).write.option("lineSep", "\r\n\r\n").option(
        "maxRecordsPerFile", 3 * FILE_CAPTURES
    ).text(path, compression="gzip")


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of an archive, gzipped or not."""
    data = gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data
    at = 0
    while (head_end := data.find(b"\r\n\r\n", at)) >= 0:
        lines = data[at:head_end].decode("utf-8", "replace").split("\r\n")[1:]
        headers = {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}
        begin = head_end + 4
        at = begin + int(headers["content-length"])
        yield headers, data[begin:at]
        at += 4


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives below ``path``; ``payloads=False`` leaves the payload bytes out.

    The payload's length and digest are those of the stored bytes; a revisit
    record has none.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in RECORD.split(", ")]
        types = [pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string() for n in names]
        schema = pa.schema(list(zip(names, types, strict=True)))
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for headers, block in parse_records(content.as_py()):
                    kind = headers["warc-type"]
                    body = block.partition(b"\r\n\r\n")[2] if kind == "response" else None
                    rows.append(
                        (
                            kind,
                            headers["warc-record-id"],
                            headers.get("warc-concurrent-to"),
                            headers.get("warc-refers-to"),
                            headers.get("warc-target-uri"),
                            None if body is None else len(body),
                            None if body is None else hashlib.sha1(body).hexdigest(),
                            block.decode("utf-8", "replace") if kind == "metadata" else None,
                            body if payloads else None,
                        )
                    )
                columns = zip(*rows, strict=True) if rows else [[]] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], schema=schema)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: ``capture_id`` and the nested ``request``, ``response`` and ``metadata`` records.

    Requests and metadata name their capture's response (or revisit) record as
    concurrent; what a capture lacks is null.
    """
    def part(name: str, *kinds: str) -> Column:
        fields = F.struct(*[c for c in records.columns if c != "concurrent_to"])
        return F.max_by(F.when(F.col("type").isin(*kinds), fields), F.when(F.col("type").isin(*kinds), F.col("record_id"))).alias(name)

    capture = F.when(F.col("type").isin("response", "revisit"), F.col("record_id")).otherwise(F.coalesce("concurrent_to", "record_id"))
    return records.groupBy(capture.alias("capture_id")).agg(
        part("request", "request"), part("response", "response", "revisit"), part("metadata", "metadata")
    )


def page_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back and give each capture's payload and what it refers to."""
    path = work_path(spark, "archives", uuid.uuid4().hex)
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    captures = assemble_captures(read_records(spark, path, payloads=False).drop("payload")).select(
        "capture_id",
        F.regexp_extract("metadata.fields", r"page_id: (-?\d+)", 1).try_cast("long").alias("page_id"),
        F.col("response.type").alias("record_type"),
        # A response holds its own payload; so keys are never null, and only revisits share them.
        F.coalesce("response.refers_to", "capture_id").alias("stored_in"),
        F.col("response.payload_bytes").alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"),
    )
    stored = captures.where("record_type = 'response'").select(
        F.col("capture_id").alias("stored_in"),
        F.col("page_id").alias("stored_page"),
        F.col("payload_bytes").alias("stored_bytes"),
        F.col("payload_digest").alias("stored_digest"),
    )
    return captures.join(stored, "stored_in", "left").select(
        "page_id",
        F.coalesce("payload_bytes", "stored_bytes").alias("payload_bytes"),
        F.coalesce("payload_digest", "stored_digest").alias("payload_digest"),
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("stored_page")).alias("refers_to"),
    )
