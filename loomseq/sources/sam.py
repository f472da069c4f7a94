"""SAM alignments: the hand-off from an aligner to the counters.

``read_sam`` reads SAM text from any aligner; ``parse_alignments`` turns SAM
fields (as text columns or a table) into typed alignments with the sample,
multi-mapping count, read length and reference end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomseq.functions.names import sample_name
from loomseq.functions.sam import cigar_length, nh_tag

SAM_FIELDS = ["qname", "flag", "rname", "pos", "mapq", "cigar", "rnext", "pnext", "tlen", "seq", "qual"]


def read_sam(spark: SparkSession, path: str) -> DataFrame:
    """SAM text files -> the alignments table layout.

    Header lines (``@``) are dropped, lines split on tabs, and optional fields
    joined back into one tab-separated ``tags`` column.  ``chunk`` is the
    file's name.
    """
    lines = spark.read.text(path).select(
        F.col("value"), F.substring_index(F.col("_metadata.file_path"), "/", -1).alias("chunk")
    ).filter(~F.col("value").startswith("@") & (F.length("value") > 0))
    parts = F.split(F.col("value"), "\t", -1)
    return lines.select(
        "chunk",
        parts.getItem(0).alias("qname"),
        parts.getItem(1).cast("int").alias("flag"),
        parts.getItem(2).alias("rname"),
        parts.getItem(3).cast("bigint").alias("pos"),
        parts.getItem(4).cast("int").alias("mapq"),
        parts.getItem(5).alias("cigar"),
        parts.getItem(6).alias("rnext"),
        parts.getItem(7).cast("bigint").alias("pnext"),
        parts.getItem(8).cast("bigint").alias("tlen"),
        F.array_join(F.slice(parts, 12, F.greatest(F.size(parts) - 11, F.lit(0))), "\t").alias("tags"),
    )


def with_sample(alignments: DataFrame, by_chunk: bool = False) -> DataFrame:
    """Distinct alignment rows with ``sample`` taken from the chunk name,
    hash-partitioned by ``(sample, qname)``.

    The partitioning serves the de-duplication and every later per-fragment
    aggregation, so a fragment's rows meet in one task after a single shuffle.
    With ``by_chunk`` the chunk itself is the unit, for per-chunk partials.
    """
    unit = F.col("chunk") if by_chunk else sample_name("chunk")
    return (
        alignments.withColumn("sample", unit)
        .repartition("sample", "qname")
        .dropDuplicates()
    )


def parse_alignments(alignments: DataFrame) -> DataFrame:
    """Typed alignments: one row per distinct alignments row.

    ``contig`` is null for ``*``; ``nh`` is the ``NH:i:`` value or 1;
    ``read_len`` sums M, I, S, = and X; ``ref_end`` is pos plus the M, D, N, =
    and X lengths minus one.  Both are null for a ``*`` CIGAR.
    """
    d = with_sample(alignments)
    return d.select(
        "sample",
        "qname",
        "flag",
        F.when(F.col("rname") != "*", F.col("rname")).alias("contig"),
        "pos",
        "mapq",
        "cigar",
        nh_tag(F.col("tags")).alias("nh"),
        cigar_length(F.col("cigar"), "MIS=X").cast("int").alias("read_len"),
        (F.col("pos") + cigar_length(F.col("cigar"), "MDN=X") - 1).alias("ref_end"),
    )
