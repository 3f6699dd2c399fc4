"""A content-addressed web archive in the WARC format.

Every payload is stored once, under its SHA-256 digest. The header of each record,
from the WARC version line to the blank line before the payload, is kept exactly
as text beside that digest. Joining the two gives the original records back: a
capture whose payload was archived before is a ``revisit`` record that refers to
the ``response`` record holding the bytes.

The folder has two Parquet tables: ``payloads(digest, response, payload)`` and
``records(record, digest, header)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickermood.llm.common import utf8

#: Payloads under so many bytes are stored with every record, as a reference to
#: another record would take as much room.
SMALL = 100
LINE = "\r\n"


def record_id(number: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), number.cast("string"), F.lit(">"))


def header(kind: Column, captured: str) -> Column:
    """The record's header lines, those of the HTTP response included."""
    size = F.col("payload_bytes").cast("string")
    http = F.concat_ws(LINE, F.lit("HTTP/1.1 200 OK"), F.lit("Content-Type: text/html; charset=utf-8"), F.concat(F.lit("Content-Length: "), size), F.lit(""), F.lit(""))
    block = F.length(http) + F.when(kind == "response", F.col("payload_bytes")).otherwise(0)
    return F.concat(F.concat_ws(
        LINE, F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind), F.concat(F.lit("WARC-Record-ID: "), record_id(F.col("record"))),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"\s+", "%20")), F.lit(f"WARC-Date: {captured}"),
        F.when(kind == "revisit", F.concat(F.lit("WARC-Refers-To: "), record_id(F.col("response")))),
        F.when(kind == "revisit", F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")), F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), block.cast("string")), F.lit(""), F.lit("")), http)


def write_archive(pages: DataFrame, folder: str, captured: str, key: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Archive one record per row of ``pages`` in ``folder``, which must be new.

    Of the rows with one payload of ``SMALL`` bytes or more, that with the smallest
    key is the response and the others revisit it. A null page is an empty payload,
    and a null address leaves out the record's address line. ``captured`` is the
    time of capture, as WARC-Date states it.
    """
    rows = pages.select(F.col(key).alias("record"), F.col(url).cast("string").alias("url"), utf8(html).alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    rows.groupBy("digest").agg(F.min("record").alias("response"), F.any_value("payload").alias("payload")).write.parquet(f"{folder}/payloads")
    stored = pages.sparkSession.read.parquet(f"{folder}/payloads").select("digest", "response")
    rows = rows.select("record", "url", "digest", F.length("payload").cast("long").alias("payload_bytes")).join(stored, "digest")
    own = (F.col("record") == F.col("response")) | (F.col("payload_bytes") < SMALL)
    kind = F.when(own, F.lit("response")).otherwise(F.lit("revisit"))
    rows.select("record", "digest", header(kind, captured).alias("header")).write.parquet(f"{folder}/records")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """``(record, header, payload, content)`` of every record in ``folder``.

    ``payload`` is the full one, for revisits too; ``content`` is the record as it
    stands in a WARC file. A payload that doesn't have the digest it is stored
    under stops the read.
    """
    payloads = spark.read.parquet(f"{folder}/payloads")
    intact = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("binary"))
    rows = spark.read.parquet(f"{folder}/records").join(payloads.select("digest", intact.alias("payload")), "digest")
    own = F.when(field("WARC-Type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return rows.select("record", "header", "payload", F.concat(F.col("header").cast("binary"), own, F.lit((2 * LINE).encode())).alias("content"))


def field(name: str) -> Column:
    """A named field of a record's header, null if it has none."""
    value = F.regexp_extract("header", rf"\r\n{name}: ([^\r\n]*)", 1)
    return F.when(value != "", value)


def capture_report(records: DataFrame, key: str = "page_id") -> DataFrame:
    """What each record read from an archive is: its payload's length and digest, its
    type, and the record a revisit refers to."""
    return records.select(
        F.col("record").alias(key), F.length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest"),
        field("WARC-Type").alias("record_type"), F.regexp_extract(field("WARC-Refers-To"), r"(-?\d+)>$", 1).cast("long").alias("refers_to"))
