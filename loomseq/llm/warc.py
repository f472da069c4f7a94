"""WARC archives: written and read as a table of record chunks.

A payload longer than ``chunk_bytes`` is written as segments: rows of a record
identifier and a chunk number, each a WARC record of its own (the first a
response, the others continuations).  Readers meet one segment at a time, and
digests are carried from chunk to chunk, so no task builds a whole record.

Records end with an empty line, and the next one starts with its version line;
Spark's text source splits files there.  A payload that holds a version line
itself is cut inside that line, so the split is always right for archives
written here.  The reader compares every block with its declared length and
stops at an archive where they differ.

Every row becomes a record with an identifier of its own, by which segments
and revisits find each other; the page's id is a field beside it.  Of records
with equal payloads of at least ``revisit_bytes`` bytes, one with the largest
id is stored, the others refer to it.

Defined results: a null payload is an empty one; a null id comes back as null;
rows that share an id, or have none, come back one by one; a null URL is left
out; an empty table gives an archive without records.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomseq.operators.common import broadcast_if_small
from loomseq.session import fresh_folder

END, VERSION = "\r\n\r\n", "WARC/1.1\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + END
RECORD_ID = "<urn:uuid:{}>"


def _cuts(text: Column) -> Column:
    """Byte positions inside every version line of ``text``."""
    def step(acc: Column, piece: Column) -> Column:
        at = (F.when(F.size(acc) > 0, F.element_at(acc, -1) + 4).otherwise(0) + F.octet_length(piece) + 6).cast("int")
        return F.concat(acc, F.array(at))

    pieces = F.split(text, r"WARC/1\.1\r\n", -1)
    none = F.array().cast("array<int>")
    return F.when(F.contains(text, F.lit(VERSION)), F.aggregate(F.slice(pieces, 1, F.size(pieces) - 1), none, step)).otherwise(none)


def write_warc(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html",
               chunk_bytes: int = 1 << 20, revisit_bytes: int = 1000, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write one record per row to gzip-compressed WARC files in ``folder``.

    The rows are staged with their identifiers first, so that revisits name
    the same ones as the records they refer to.
    """
    text = F.coalesce(F.col(payload_column), F.lit(""))
    staged = fresh_folder(pages.sparkSession, "warc-rows")
    pages.select(F.expr("uuid()").alias("record"), F.col(id_column).alias("id"), F.col(url_column).alias("url"), text.alias("text"),
                 F.octet_length(text).alias("bytes"), F.sha1(F.encode(text, "UTF-8")).alias("digest")).write.parquet(staged)
    rows = pages.sparkSession.read.parquet(staged)
    stored = (rows.filter(F.col("bytes") >= revisit_bytes).groupBy(F.col("digest").alias("same"))
              .agg(F.max(F.struct("id", "record"))["record"].alias("stored"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"))
    rows = (rows.join(broadcast_if_small(stored), (F.col("digest") == F.col("same")) & (F.col("bytes") >= revisit_bytes), "left")
            .withColumn("stored", F.when(F.col("stored") != F.col("record"), F.col("stored"))))
    starts = F.array_sort(F.array_distinct(F.concat(
        F.sequence(F.lit(0), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(chunk_bytes)), _cuts(F.col("text")))))
    chunks = (rows.withColumn("starts", F.when(F.col("stored").isNull(), starts).otherwise(F.array(F.lit(0))))
              .select("*", F.posexplode("starts").alias("chunk", "start"))
              .withColumn("end", F.coalesce(F.get("starts", F.col("chunk") + 1), F.col("bytes"))))
    first, whole, revisit = F.col("chunk") == 0, F.size("starts") == 1, F.col("stored").isNotNull()
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    urn = lambda c: F.concat(F.lit(RECORD_ID.split("{")[0]), c, F.lit(">"))
    own = F.when(first, urn(F.col("record"))).otherwise(urn(F.concat("record", F.lit("/"), F.col("chunk") + 1)))
    block = F.when(revisit, F.lit(b"")).otherwise(F.concat(
        F.when(first, F.lit(HTTP_HEAD.encode())).otherwise(F.lit(b"")),
        F.substring(F.encode("text", "UTF-8"), F.col("start") + 1, F.col("end") - F.col("start"))))
    head = F.concat(
        F.lit(VERSION),
        line("WARC-Type", F.when(revisit, "revisit").when(first, "response").otherwise("continuation")),
        line("WARC-Record-ID", own),
        F.coalesce(line("Page-ID", F.col("id").cast("string")), F.lit("")),
        line("WARC-Date", F.lit(date)),
        F.coalesce(line("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, line("WARC-Refers-To", urn(F.col("stored")))).otherwise(""),
        F.when(whole, "").otherwise(F.concat(line("WARC-Segment-Number", (F.col("chunk") + 1).cast("string")),
                                             line("WARC-Segment-Origin-ID", urn(F.col("record"))))),
        line("Content-Type", F.lit("application/http;msgtype=response")),
        F.lit("Content-Length: "), F.octet_length("block").cast("string"), F.lit(END))
    chunks.withColumn("block", block).select(F.concat(F.encode(head, "UTF-8"), "block").cast("string").alias("value")).write.text(
        folder, compression="gzip", lineSep=END)


def read_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """The archive's chunks: record, id, type, refers_to, chunk (from 1), segmented, payload."""
    rows = spark.read.text(folder, lineSep=END + VERSION)
    field = lambda name: F.regexp_extract("head", rf"(?im)^{name}: *([^\r\n]*)", 1)
    urn = lambda name: F.regexp_extract(field(name), RECORD_ID.format("([^/>]*)").removesuffix(">"), 1)
    chunk = F.coalesce(field("WARC-Segment-Number").try_cast("int"), F.lit(1))
    found = rows.withColumn("head", F.substring_index("value", END, 1)).filter("head != ''").select(
        field("WARC-Type").alias("type"), urn("WARC-Record-ID").alias("record"), field("Page-ID").try_cast("long").alias("id"), urn("WARC-Refers-To").alias("refers_to"),
        chunk.alias("chunk"), (field("WARC-Segment-Number") != "").alias("segmented"), field("Content-Length").cast("int").alias("length"),
        (F.octet_length("head") + 4).alias("at"), F.octet_length(F.substring_index("value", END, 2)).alias("body"), F.col("value").cast("binary").alias("data"))
    trailing = F.octet_length("data") - F.col("at") - F.col("length")
    http = F.when((F.col("chunk") == 1) & (F.col("length") > 0), F.col("body") + 4).otherwise(F.col("at"))
    return found.filter(F.assert_true(trailing.isin(0, 4), F.lit("a record's length differs from its Content-Length")).isNull()).select(
        "record", "id", "type", "refers_to", "chunk", "segmented",
        F.substring("data", http + 1, F.col("at") + F.col("length") - http).alias("payload"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Length and SHA-1 of every record, from its chunks in order."""
    key, page, last, size, digest = None, None, 0, 0, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"record": [key], "id": pa.array([page], pa.int64()), "payload_bytes": pa.array([size], pa.int64()),
                                           "payload_digest": [digest.hexdigest()]})

    for batch in batches:
        for record, number, chunk, payload in zip(*batch.columns):
            record, chunk = record.as_py(), chunk.as_py()
            if digest is None or record != key:
                if digest is not None:
                    yield row()
                key, page, last, size, digest = record, number.as_py(), 0, 0, hashlib.sha1()
            if chunk != last:
                digest.update(payload.as_buffer())
                last, size = chunk, size + len(payload.as_buffer())
    if digest is not None:
        yield row()


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: id, payload_bytes, payload_digest, record_type, refers_to.

    Revisits have the length and digest of the record they refer to; ``refers_to``
    is the id of its page.
    """
    chunks = read_chunks(spark, folder)
    whole = chunks.filter("type = 'response' and not segmented").select(
        "record", "id", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"))
    parts = (chunks.filter("segmented").select("record", "id", "chunk", "payload").repartition("record").sortWithinPartitions("record", "chunk")
             .mapInArrow(_digests, "record string, id long, payload_bytes long, payload_digest string"))
    stored = whole.union(parts)
    revisits = chunks.filter("type = 'revisit'").select("id", F.col("refers_to").alias("record"))
    again = revisits.join(stored.withColumnRenamed("id", "of"), "record").select(
        "id", "payload_bytes", "payload_digest", F.lit("revisit").alias("record_type"), F.col("of").alias("refers_to"))
    return stored.drop("record").select("*", F.lit("response").alias("record_type"), F.lit(None).cast("long").alias("refers_to")).union(again)
