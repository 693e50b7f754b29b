"""Web archives (WARC 1.1) in which each payload is stored once.

Writing: the headers of all pages meet by payload digest; the first page of a
digest becomes a ``response`` record, the others ``revisit`` records that refer
to it and carry no payload.  Reading: records are parsed by their stated length,
and revisits are joined to the responses they refer to.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import materialize

#: Ends a record; Spark's text writer puts it after each row.
RECORD_END = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Keeps a file small enough to be read as one value.
RECORDS_PER_FILE = 10_000


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base 32, as archives write it: 40 bits (10 hex digits) give 8 characters."""
    digits = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    sha1 = F.sha1(payload)
    parts = (F.lpad(F.conv(F.substring(sha1, start, 10), 16, 32), 8, "0") for start in (1, 11, 21, 31))
    return F.translate(F.concat(*parts), digits, alphabet)


def write_archives(
    pages: DataFrame,
    path: str,
    smallest_revisit: int = 0,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    written_at: datetime | None = None,
) -> None:
    """Write one record per row of ``pages`` to compressed archives in the new folder ``path``.

    Of rows with equal payloads of at least ``smallest_revisit`` bytes, that with
    the smallest id is the response.  A null payload is an empty one, a null URL
    leaves its header out, and rows without an id are always responses.
    """
    pages = pages.select(
        F.col(id_column).cast("string").alias("id"),
        F.col(id_column).alias("order"),
        F.regexp_replace(F.col(url_column), r"[\r\n]+", " ").alias("url"),
        F.coalesce(F.col(payload_column), F.lit("")).alias("payload"),
    ).withColumn("digest", payload_digest(F.col("payload")))
    headers = pages.where(F.octet_length("payload") >= smallest_revisit).where("id IS NOT NULL")
    repeated = headers.groupBy("digest").agg(F.min("order").cast("string").alias("original"), F.count("*").alias("n")).where("n > 1")
    # Written, so that the pages themselves are shuffled only if there are many repeated payloads.
    pages = pages.join(materialize(repeated.drop("n")), "digest", "left")

    revisit = F.coalesce(
        (F.col("original") != F.col("id")) & (F.octet_length("payload") >= smallest_revisit), F.lit(False)
    )
    block = F.concat(F.lit(HTTP_HEAD), F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    date = (written_at or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    head = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.when(revisit, F.lit("WARC-Type: revisit")).otherwise(F.lit("WARC-Type: response")),
        # Every record has an id of its own, also where its page has none.
        F.concat(F.lit("WARC-Record-ID: <urn:"), F.coalesce(F.concat(F.lit("page:"), "id"), F.concat(F.lit("uuid:"), F.uuid())), F.lit(">")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), "original", F.lit(">"))),
        F.when(revisit, F.lit(f"WARC-Profile: {SAME_PAYLOAD}")),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    )
    records = pages.select(F.concat(head, F.lit("\r\n\r\n"), block).alias("value"))
    records.write.option("lineSep", RECORD_END).option("compression", "gzip").option(
        "maxRecordsPerFile", RECORDS_PER_FILE
    ).text(path)


def parse_archive(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and payload of every record of one archive."""
    stream = io.BytesIO(content)
    stream = gzip.GzipFile(fileobj=stream) if content[:2] == b"\x1f\x8b" else stream
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        yield headers, block.partition(b"\r\n\r\n")[2]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in ``path``: ``id``, ``url``, ``record_type``, ``refers_to``, ``digest``, ``payload_bytes``.

    Digest and length of a response are measured on what the archive holds; a
    revisit has those of the response it refers to, and a null length if no
    archive in ``path`` holds that response.
    """
    schema = "id string, url string, record_type string, refers_to string, digest string, payload_bytes long"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for headers, payload in parse_archive(content.as_py()):
                    response = headers["warc-type"] == "response"
                    rows.append(
                        {
                            "id": _page(headers["warc-record-id"]),
                            "url": headers.get("warc-target-uri"),
                            "record_type": headers["warc-type"],
                            "refers_to": _page(headers.get("warc-refers-to")),
                            "digest": base64.b32encode(hashlib.sha1(payload).digest()).decode()
                            if response
                            else headers["warc-payload-digest"].removeprefix("sha1:"),
                            "payload_bytes": len(payload) if response else None,
                        }
                    )
                kinds = dict.fromkeys(("id", "url", "record_type", "refers_to", "digest"), pa.string())
                yield pa.RecordBatch.from_pylist(rows, pa.schema({**kinds, "payload_bytes": pa.int64()}))

    files = spark.read.format("binaryFile").load(path).select("content")
    records = materialize(files.mapInArrow(read, schema))
    responses = records.where("record_type = 'response' AND id IS NOT NULL").groupBy(
        F.col("digest").alias("full_digest"), F.col("id").alias("original")
    ).agg(F.first("payload_bytes").alias("full_bytes"))
    revisits = records.where("record_type = 'revisit'").join(
        responses, (F.col("digest") == F.col("full_digest")) & (F.col("refers_to") == F.col("original")), "left"
    )
    columns = ["id", "url", "record_type", "refers_to", "digest"]
    return records.where("record_type = 'response'").unionByName(revisits.select(*columns, F.col("full_bytes").alias("payload_bytes")))


def _page(uri: str | None) -> str | None:
    """The page id in a record's URI; None if it names no page."""
    return uri.removeprefix("<urn:page:").removesuffix(">") if uri and uri.startswith("<urn:page:") else None
