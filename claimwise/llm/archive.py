"""A content-addressed web archive: payloads stored once by SHA-256, exact WARC headers beside them."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.sources.writers import write_table

#: Records with equal payloads of at least so many bytes refer to the first of them.
REVISIT_BYTES = 100
END = "\r\n"


def _payload(html: str = "html") -> Column:
    return F.coalesce(F.col(html), F.lit("")).cast("binary")


def _head(date: str) -> Column:
    """The WARC and HTTP headers of a record, up to its payload."""
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
                    F.col("payload_bytes"), F.lit(END * 2))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(END))
    lines = [
        F.lit(f"WARC/1.1{END}"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id"), F.lit(">"))),
        line("WARC-Date", F.lit(date)),
        # Blanks and control characters would end the line or forge another one.
        F.coalesce(line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]+", "%20")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.coalesce(line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to"), F.lit(">"))), F.lit("")),
        F.when(revisit, f"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest{END}")
        .otherwise(""),
        line("Content-Type", F.lit("application/http;msgtype=response")),
        line("Content-Length", F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))),
        F.lit(END), http,
    ]
    return F.concat(*lines)


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Archive ``pages`` (page_id, url, html) below the new folder ``folder``.

    ``headers`` holds page_id, digest and head: the exact header bytes of one
    WARC record a page.  ``payloads`` holds each different payload once with
    its digest.  The payload is the html in UTF-8, empty if null.  Of records
    with equal payloads of at least 100 bytes the one with the smallest
    page_id is a response and the others are revisits of it; smaller ones are
    all responses.  A null url leaves out the target line.  ``date`` is the
    time of capture, as the pages carry none.
    """
    digest = F.sha2(_payload(), 256)
    entries = pages.select("page_id", "url", digest.alias("digest"), F.octet_length(_payload()).alias("payload_bytes"))
    first = entries.filter(F.col("payload_bytes") >= REVISIT_BYTES).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    entries = entries.join(first, "digest", "left").withColumn(
        "refers_to", F.when(F.col("first") != F.col("page_id"), F.col("first")))
    write_table(entries.select("page_id", "digest", _head(date).alias("head")), os.path.join(folder, "headers"))
    stored = pages.select(digest.alias("digest"), F.col("html")).groupBy("digest").agg(F.first("html").alias("html"))
    write_table(stored.select("digest", _payload().alias("payload")), os.path.join(folder, "payloads"))


def _tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    headers, payloads = (spark.read.parquet(os.path.join(folder, t)) for t in ("headers", "payloads"))
    wrong = F.raise_error(F.concat(F.lit("the stored payload does not match its digest "), F.col("digest")))
    found = F.sha2("payload", 256)
    return headers, payloads.withColumn("digest", F.when(found == F.col("digest"), found).otherwise(wrong))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """The original records (page_id, record binary), joined from headers and payloads; digests are verified."""
    headers, payloads = _tables(spark, folder)
    body = F.when(F.col("head").contains(f"{END}WARC-Type: revisit{END}"), F.lit(b"")).otherwise(F.col("payload"))
    return headers.join(payloads, "digest").select(
        "page_id", F.concat(F.col("head").cast("binary"), body, F.lit((END * 2).encode())).alias("record"))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """What the archive says of each page, its payload's length and digest measured on the stored bytes.

    Columns: page_id, payload_bytes, payload_digest, record_type and
    refers_to (the page that a revisit refers to, else null).
    """
    headers, payloads = _tables(spark, folder)
    payloads = payloads.select("digest", F.octet_length("payload").cast("long").alias("payload_bytes"))
    field = lambda pattern: F.regexp_extract("head", rf"\r\n{pattern}\r\n", 1)
    refers = field(r"WARC-Refers-To: <urn:page:(-?\d+)>")
    return headers.join(payloads, "digest").select(
        "page_id", "payload_bytes", F.col("digest").alias("payload_digest"),
        field(r"WARC-Type: (\w+)").alias("record_type"), F.when(refers != "", refers).cast("long").alias("refers_to"))
