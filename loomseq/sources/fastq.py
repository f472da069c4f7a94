"""FASTQ records and fragments.

``fastq_records`` has one row per FASTQ record (one mate); ``fragments`` has
one row per read with both mates side by side::

    sample string, ordinal bigint, paired boolean,
    r1 struct<header, seq, plus, qual>, r2 struct<header, seq, plus, qual>

``read_fastq`` reads plain and compressed files from any storage that Spark can
read.  Plain files are cut into byte ranges for many tasks.  Records are told by
the number of their first line, never by its text, so a quality line starting with
``@`` is never mistaken for a header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomseq.functions.names import mate_of_file, run_of_file
from loomseq.functions.reads import base_id
from loomseq.operators.common import broadcast_if_small
from loomseq.sources.lines import numbered_lines
from loomseq.sources.manifest import manifest_entries

READ_STRUCT = "struct<header:string,seq:string,plus:string,qual:string>"
RECORD_SCHEMA = "file_name string, record_no bigint, header string, seq string, plus string, qual string"


def record_struct(prefix: str = "") -> F.Column:
    return F.struct(*[F.col(prefix + c).alias(c) for c in ("header", "seq", "plus", "qual")])


def read_fastq(spark: SparkSession, paths: list[str]) -> DataFrame:
    """FASTQ files -> ``fastq_records`` rows (``record_no`` from 0 per file).

    Four lines make a record, whatever they hold.  Empty lines after the last record
    are left out; of a record cut short by the file's end, the missing fields are null
    (the sequence empty).
    """
    if not paths:
        return spark.createDataFrame([], RECORD_SCHEMA)
    part = F.col("line_no") % 4
    fields = [F.first(F.when(part == i, F.col("value")), ignorenulls=True).alias(name)
              for i, name in enumerate(("header", "seq", "plus", "qual"))]
    records = numbered_lines(spark, paths).groupBy("file", "file_name", F.floor(F.col("line_no") / 4).alias("record_no")).agg(*fields)
    return records.filter(F.col("header") != "").select(
        "file_name", "record_no", "header", F.coalesce("seq", F.lit("")).alias("seq"), "plus", "qual")


def fragments_from_records(records: DataFrame, manifest_lines: DataFrame) -> DataFrame:
    """Zip the mate files of each manifest entry by record position.

    Exact repeated records count once, mate ids are not compared, and a
    missing mate-2 record leaves ``r2`` null.  One shuffle on
    ``(entry, record_no)`` de-duplicates and pairs at once; the manifest
    (one row per file) is broadcast.
    """
    entries = manifest_entries(manifest_lines)
    as1 = entries.select(F.col("file1").alias("file_name"), "file1", "file2", "sample", F.lit(1).alias("mate"))
    as2 = entries.filter(F.col("file2").isNotNull()).select(
        F.col("file2").alias("file_name"), "file1", "file2", "sample", F.lit(2).alias("mate"))
    roles = broadcast_if_small(as1.unionByName(as2))
    tagged = records.join(roles, "file_name")
    rec = record_struct()
    grouped = tagged.groupBy("sample", "file1", "file2", "record_no").agg(
        F.first(F.when(F.col("mate") == 1, rec), ignorenulls=True).alias("r1"),
        F.first(F.when(F.col("mate") == 2, rec), ignorenulls=True).alias("r2"),
    )
    return grouped.filter(F.col("r1").isNotNull()).select(
        "sample", F.col("record_no").alias("ordinal"), F.col("file2").isNotNull().alias("paired"), "r1", "r2"
    )


def mate_records(records: DataFrame) -> DataFrame:
    """Records of ``<run>_1`` / ``<run>_2`` files with run, extension and mate."""
    ext = F.regexp_extract(F.col("file_name"), r"^[^.]*(\..*)$", 1)
    return records.select(
        "*", run_of_file(F.col("file_name")).alias("run"), ext.alias("ext"),
        mate_of_file(F.col("file_name")).alias("mate"),
    ).filter(F.col("mate").isNotNull())


def pair_by_position(records: DataFrame) -> DataFrame:
    """Each mate-1 record of a run with both mate files, with whether a
    mate-2 record of the same position exists and whether the ids agree."""
    m = mate_records(records)
    runs = m.groupBy("run", "ext").agg(F.countDistinct("mate").alias("nm")).filter(F.col("nm") == 2)
    m = m.join(broadcast_if_small(runs.select("run", "ext")), ["run", "ext"])
    g = m.groupBy("run", "ext", "record_no").agg(
        F.first(F.when(F.col("mate") == 1, base_id(F.col("header"))), ignorenulls=True).alias("id1"),
        F.max((F.col("mate") == 1).cast("int")).alias("has1"),
        F.max((F.col("mate") == 2).cast("int")).alias("has2"),
        F.first(F.when(F.col("mate") == 2, base_id(F.col("header"))), ignorenulls=True).alias("id2"),
    ).filter(F.col("has1") == 1)
    found = F.col("has2") == 1
    return g.select("run", "record_no", found.alias("mate2_found"),
                    F.when(found, F.col("id1") == F.col("id2")).alias("ids_match"))


def pair_by_id(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Re-pair mates by read id after per-mate processing.

    Returns ``(pairs, orphans)``.  Each mate-2 record whose id occurs in the
    same run's mate 1 pairs with the mate-1 record of that id with the largest
    record number; the pairs keep mate 2's order.  Orphans are the ids seen in
    only one mate.
    """
    m = mate_records(records.dropDuplicates()).withColumn("read_id", base_id(F.col("header")))
    m1 = m.filter(F.col("mate") == 1).groupBy("run", "read_id").agg(F.max("record_no").alias("r1_record_no"))
    m2 = m.filter(F.col("mate") == 2).select("run", "read_id", F.col("record_no").alias("r2_record_no"))
    pairs = m2.join(m1, ["run", "read_id"]).select("run", "r2_record_no", "read_id", "r1_record_no")
    ids1 = m1.select("run", "read_id", F.lit(1).alias("mate"))
    ids2 = m2.select("run", "read_id").distinct().withColumn("mate", F.lit(2))
    orphans = ids1.join(ids2.select("run", "read_id"), ["run", "read_id"], "left_anti").unionByName(
        ids2.join(ids1.select("run", "read_id"), ["run", "read_id"], "left_anti"))
    return pairs, orphans
