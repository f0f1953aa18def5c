"""A content-addressed archive of web pages as WARC records.

The archive has two tables in a folder:

* ``headers``: one row per record with its exact header bytes (the WARC header
  and the HTTP header) and the SHA-256 of its payload;
* ``payloads``: the bytes of each different payload, once, under their digest.

A record is put together again by joining the two, after the payload's digest has
been computed anew and found right.  Pages with a payload seen before become
revisit records, which point to the record that holds it.  ``write_files`` and
``read_files`` exchange the same records as ordinary WARC files.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docpulse.operators.graph import join_spread

END = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "urn:page:"


def _line(name: str, value: Column) -> Column:
    """A header line, or nothing if the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(END)), F.lit(""))


def records_of(pages: DataFrame, date: str, least_shared: int = 100, id_column: str = "page_id",
               url_column: str = "url", payload_column: str = "html") -> DataFrame:
    """A WARC record for every page: ``head`` (its header bytes), ``digest`` and ``payload``.

    Of pages with equal payloads of ``least_shared`` bytes or more, the one with the
    smallest id is a response and the others revisit it.  Smaller payloads are always
    responses.  A null payload is empty; a null address leaves its header line out.
    Pages that repeat the smallest id are all responses; pages without an id are
    revisits if an equal payload has one, else responses.
    """
    payload = F.coalesce(F.col(payload_column).cast("binary"), F.lit("").cast("binary"))
    rows = pages.select(F.col(id_column).cast("long").alias("page"), F.col(url_column).cast("string").alias("url"),
                        payload.alias("payload")).withColumns({"digest": F.sha2("payload", 256), "size": F.length("payload")})
    shared = rows.where(F.col("size") >= least_shared).groupBy("digest").agg(F.min("page").alias("first"))
    marked = join_spread(rows, shared, "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("page").eqNullSafe(F.col("first"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
                    F.col("size").cast("string"), F.lit(END + END))
    name = F.concat(F.lit(f"<{RECORD}"), F.coalesce(F.col("page").cast("string"), F.lit("none")), F.lit(">"))
    head = F.concat(
        F.lit(f"WARC/1.1{END}"), _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", name), _line("WARC-Date", F.lit(date)),
        _line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        _line("WARC-Refers-To", F.when(revisit, F.concat(F.lit(f"<{RECORD}"), F.col("first").cast("string"), F.lit(">")))),
        _line("WARC-Profile", F.when(revisit, PROFILE)),
        _line("Content-Type", F.lit("application/http; msgtype=response")),
        _line("Content-Length", (F.length(http) + F.when(revisit, 0).otherwise(F.col("size"))).cast("string")),
        F.lit(END), http)
    return marked.select(head.cast("binary").alias("head"), "digest", "payload")


def store(records: DataFrame, folder: str) -> None:
    """Add records to the archive in ``folder``; payloads that it holds already are not written again."""
    spark = records.sparkSession
    new = records.select("digest", "payload").dropDuplicates(["digest"])
    known = _table(spark, folder, "payloads")
    if known is not None:
        new = new.join(known.select("digest"), "digest", "left_anti")
    new.write.mode("append").parquet(f"{folder}/payloads")
    records.select("head", "digest").write.mode("append").parquet(f"{folder}/headers")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return None
    return spark.read.parquet(f"{folder}/{name}")


def restore(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive: ``head``, ``digest`` and the full ``payload``, also of revisits.

    Fails if a payload is missing or no longer has its digest.
    """
    headers, payloads = (spark.read.parquet(f"{folder}/{n}") for n in ("headers", "payloads"))
    sound = payloads.withColumn("payload", F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")))
    whole = headers.join(sound, "digest", "left")
    return whole.select("head", "digest", F.coalesce(
        "payload", F.raise_error(F.concat(F.lit("payload lost or damaged: "), F.col("digest"))).cast("binary")).alias("payload"))


def field(head: Column, name: str) -> Column:
    """The value of a WARC header line, null if there is none."""
    found = F.regexp_extract(head.cast("string"), rf"\n{re.escape(name)}: ([^\r\n]*)\r\n", 1)
    return F.when(found != "", found)


def page_of(reference: Column) -> Column:
    """The page id in a record id such as ``<urn:page:7>``."""
    return F.regexp_extract(reference, rf"^<{RECORD}(-?\d+)>$", 1).try_cast("long")


def write_files(records: DataFrame, folder: str) -> None:
    """Write records as gzipped WARC files, one per partition; revisits without their payload."""
    body = F.when(field(F.col("head"), "WARC-Type") == "revisit", F.lit("").cast("binary")).otherwise(F.col("payload"))
    # a record ends with two line ends, which is what Spark puts after each text
    records.select(F.concat("head", body).cast("string").alias("value")).write.option("lineSep", END + END).text(
        folder, compression="gzip")


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """The records of WARC files, gzipped or plain: ``head`` and ``payload`` as written. A file must fit in a task's memory."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import gzip

        for batch in batches:
            for data in batch.column("content").to_pylist():
                data = gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data
                heads, payloads, at = [], [], 0
                while at < len(data):
                    body = data.index(b"\r\n\r\n", at) + 4
                    length = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", data[at:body])[1])
                    inner = data.find(b"\r\n\r\n", body, body + length)
                    inner = inner + 4 if inner >= 0 and data.startswith(b"HTTP/", body) else body
                    heads.append(data[at:inner])
                    payloads.append(data[inner:body + length])
                    at = body + length + 4
                yield pa.RecordBatch.from_arrays([pa.array(heads, pa.binary()), pa.array(payloads, pa.binary())], ["head", "payload"])

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(parse, "head binary, payload binary")
