"""Web archives (WARC): writing captures of pages, reading them back, assembling transactions.

A capture is three records: the response (or, for a payload that another
response has already, a revisit of it), the request and the metadata.  The last
two name the first in ``WARC-Concurrent-To``, and assembly brings the three
together again.  Archives are gzip files that Spark writes and reads, so they may
lie in any store that it reaches.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Shorter payloads are never written as revisits.
LEAST_REVISITED = 1000
#: Records in an archive file, at most; a task holds one file in memory.
RECORDS_PER_FILE = 6000
_LINE = "\r\n"
_RECORD = ("type string, record_id string, capture_id string, uri string, refers_to string, digest string, "
           "length bigint, payload string, fields map<string,string>")


def _record_id(kind: str, page: Column, url: Column) -> Column:
    digest = F.md5(F.concat_ws("|", F.lit(kind), page.cast("string"), url).cast("binary"))
    parts = [F.substring(digest, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _record(headers: list[tuple[str, Column]], block: Column) -> Column:
    """One record but for its last line feed, which the writer adds; headers without a value are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in headers]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    return F.concat(F.concat_ws(_LINE, F.lit("WARC/1.0"), *lines, length), F.lit(2 * _LINE), block, F.lit(_LINE + "\r"))


def write_captures(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write ``page_id``, ``url`` and ``html`` of each row as a capture under ``path``.

    Of equal payloads of ``LEAST_REVISITED`` bytes or more, that of the largest
    ``page_id`` becomes a response and the others revisit it.  Rows that repeat
    this id and payload are all responses.  Null html is an empty payload; null
    urls and ids are left out of the headers.
    """
    body = F.coalesce("html", F.lit(""))
    rows = pages.select(
        "page_id", F.regexp_replace("url", r"[\r\n]", "").alias("url"), body.alias("body"),
        F.sha1(body.cast("binary")).alias("digest"), F.octet_length(body).alias("length"))
    originals = (
        rows.where(F.col("length") >= LEAST_REVISITED).groupBy(F.col("digest").alias("of"))
        .agg(F.max(F.struct("page_id", "url")).alias("original"), F.count("*").alias("n")).where("n > 1"))
    rows = rows.join(originals.drop("n"), F.col("digest") == F.col("of"), "left")
    revisit = F.col("original").isNotNull() & ~F.col("original.page_id").eqNullSafe(F.col("page_id"))

    own = _record_id("capture", F.col("page_id"), F.col("url"))
    common = [("WARC-Date", F.lit(date)), ("WARC-Target-URI", F.col("url"))]
    # The length of the payload stands in the HTTP header, also where a revisit leaves the payload out.
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_LINE}Content-Type: text/html; charset=utf-8{_LINE}Content-Length: "),
                    F.col("length").cast("string"), F.lit(2 * _LINE))
    response = _record([
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", own), *common,
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        ("WARC-Refers-To", F.when(revisit, _record_id("capture", F.col("original.page_id"), F.col("original.url")))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
    ], F.when(revisit, http).otherwise(F.concat(http, "body")))
    request = _record([
        ("WARC-Type", F.lit("request")), ("WARC-Record-ID", _record_id("request", F.col("page_id"), F.col("url"))),
        ("WARC-Concurrent-To", own), *common, ("Content-Type", F.lit("application/http; msgtype=request")),
    ], F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(" HTTP/1.1" + 2 * _LINE)))
    page = lambda name, value: F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(_LINE))
    fields = F.concat_ws("", page("page-id", F.col("page_id")), F.when(revisit, page("revisited-page-id", F.col("original.page_id"))))
    metadata = _record([
        ("WARC-Type", F.lit("metadata")), ("WARC-Record-ID", _record_id("metadata", F.col("page_id"), F.col("url"))),
        ("WARC-Concurrent-To", own), *common, ("Content-Type", F.lit("application/warc-fields")),
    ], fields)
    records = rows.select(F.explode(F.array(request, response, metadata)).alias("value"))
    (records.write.option("compression", "gzip").option("lineSep", "\n")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _headers(stream) -> tuple[str, dict[str, str]] | None:
    """First line and named fields up to an empty line; None at the end of the stream."""
    first = stream.readline()
    while first in (b"\r\n", b"\n"):
        first = stream.readline()
    if not first:
        return None
    fields = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return first.decode("utf-8", "replace").strip(), fields


def parse_records(archive: bytes, payloads: bool = True) -> Iterator[dict]:
    """The records of one archive file, gzip or plain.

    The digest and length of a response are those of the payload found; a
    payload that does not match its recorded SHA-1 raises ValueError.  With
    ``payloads`` false the payloads themselves are left out.
    """
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(archive))) if archive[:2] == b"\x1f\x8b" else io.BytesIO(archive)
    while (head := _headers(stream)) is not None:
        version, headers = head
        if not version.startswith("WARC/"):
            raise ValueError(f"not a record: {version[:40]!r}")
        size = int(headers.get("content-length", 0))
        block = stream.read(size)
        if len(block) < size:
            raise ValueError("the archive ends within a record")
        kind = headers.get("warc-type")
        digest, length = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None, None
        payload, fields = None, {}
        if kind in ("response", "revisit"):
            inner = io.BytesIO(block)
            _, fields = _headers(inner) or ("", {})
            length = int(fields.get("content-length", 0))
            if kind == "response":
                payload = inner.read()
                length = len(payload)
                found = hashlib.sha1(payload).hexdigest()
                if digest not in (None, found):
                    raise ValueError(f"payload of {headers.get('warc-record-id')} does not match its digest")
                digest = found
        elif kind == "metadata":
            fields = (_headers(io.BytesIO(b"fields\r\n" + block)) or ("", {}))[1]
        yield {
            "type": kind, "record_id": headers.get("warc-record-id"),
            "capture_id": headers.get("warc-concurrent-to", headers.get("warc-record-id")),
            "uri": headers.get("warc-target-uri"), "refers_to": headers.get("warc-refers-to"), "digest": digest,
            "length": length, "payload": payload.decode("utf-8", "replace") if payload is not None and payloads else None,
            "fields": list(fields.items()),
        }


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row for each record of the archive files under ``path``."""
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = to_arrow_schema(spark.createDataFrame([], _RECORD).schema)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                held, size = [], 0
                for record in parse_records(content.as_py(), payloads):
                    held.append(record)
                    size += len(record["payload"] or "") + 500
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, _RECORD)


def assemble(records: DataFrame) -> DataFrame:
    """One nested row for each capture: ``capture_id``, ``uri``, ``response``, ``request``, ``metadata``.

    ``response`` also stands for a revisit.  Requests and metadata find their
    response through the record that they are concurrent to.  A response without
    them has nulls there; they without a response are left out.  Records written
    twice give as many rows as there are responses.
    """
    of = lambda kind, value: F.first(F.when(F.col("type") == kind, value), ignorenulls=True)
    response = F.struct("type", "record_id", "uri", "refers_to", "digest", "length", "payload")
    together = records.groupBy("capture_id").agg(
        F.collect_list(F.when(F.col("type").isin("response", "revisit"), response)).alias("responses"),
        of("request", F.struct("record_id", "uri")).alias("request"),
        of("metadata", F.col("fields")).alias("metadata"))
    return together.select("capture_id", F.explode("responses").alias("response"), "request", "metadata").select(
        "capture_id", "response.uri", "response", "request", "metadata")
