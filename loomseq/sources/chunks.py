"""Reading tab-joined chunk files back into fragments.

Each line holds 4 (single-end) or 8 (paired) tab-separated FASTQ fields.  A
file's layout comes from its first line; lines whose field count differs
from the layout are dropped and counted per file.  The sample is taken from
a ``sample=<s>`` folder when present, else from the chunk's file name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomseq.functions.names import sample_name

_FIELDS = ("header", "seq", "plus", "qual")


def _mate(parts, offset: int) -> F.Column:
    return F.struct(*[parts.getItem(offset + i).alias(f) for i, f in enumerate(_FIELDS)])


def chunk_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of chunk files with file path, field list and the file's layout.

    The first line of a file is the one with the smallest
    ``(file_block_start, row position)``; text splits of one file are read in
    block order, so this is the file's first line whether or not it is
    compressed.
    """
    raw = spark.read.option("recursiveFileLookup", "false").text(path).select(
        F.col("value"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_pos"),
    )
    parts = raw.select("file_path", "block_start", "row_pos", F.split(F.col("value"), "\t", -1).alias("parts"))
    first = parts.groupBy("file_path").agg(
        F.min_by(F.size("parts"), F.struct("block_start", "row_pos")).alias("layout"))
    return parts.join(first, "file_path")


def read_chunks(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """``(fragments, dropped)``.

    ``fragments``: ``sample, r1, r2`` (r2 null for single-end), fields restored
    exactly; empty fields read as empty strings.  ``dropped``: lines dropped
    per file because their field count does not match the layout.
    """
    lines = chunk_lines(spark, path)
    folder_sample = F.regexp_extract(F.col("file_path"), r"/sample=([^/]+)/", 1)
    sample = F.when(folder_sample != "", F.expr("url_decode(regexp_extract(file_path, '/sample=([^/]+)/', 1))")) \
        .otherwise(sample_name(F.col("file_path")))
    ok = ((F.col("layout") == 8) & (F.size("parts") == 8)) | ((F.col("layout") == 4) & (F.size("parts") == 4))
    good = lines.filter(ok).select(
        sample.alias("sample"), _mate(F.col("parts"), 0).alias("r1"),
        F.when(F.col("layout") == 8, _mate(F.col("parts"), 4)).alias("r2"),
    )
    dropped = lines.filter(~ok).groupBy("file_path").agg(F.count(F.lit(1)).alias("dropped_lines"))
    return good, dropped
