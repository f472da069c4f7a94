"""FASTA files -> positioned sequence tiles.

Files are read from any storage that Spark can read; plain ones are cut into byte
ranges for many tasks, compressed ones form one range each.  Neighbouring lines of
bases are joined as they are read, so that few rows are sorted.  Contig names and
base positions are derived with windows over one range at a time plus a small
table of per-range totals, so no file is ever handled whole by one task.  Lines
are finally cut into fixed-width tiles: ``contig`` (name up to the first white
space), ``start_pos`` (1, 1 + width, ...) and ``seq`` (case kept, last tile
shorter).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomseq.session import ship_package
from loomseq.sources.lines import placed_lines

#: About as many bases are joined in one row.
JOINED = 1 << 14


def _join_bases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins neighbouring lines of one byte range, except headers; a joined line has the place of its first."""
    for lines in batches:
        if lines.num_rows:
            header = pc.starts_with(lines["value"], ">").to_numpy(zero_copy_only=False)
            part = np.cumsum(pc.binary_length(lines["value"]).to_numpy()) // JOINED
            file = lines["file"].dictionary_encode().indices.to_numpy()
            begins = header.copy()
            begins[0] = True
            begins[1:] |= header[:-1]
            for column in (part, file, lines["range"].to_numpy()):
                begins[1:] |= column[1:] != column[:-1]
            first = np.flatnonzero(begins)
            groups = pa.ListArray.from_arrays(pa.array(np.append(first, lines.num_rows), pa.int32()), lines["value"])
            kept = lines.take(pa.array(first))
            lines = kept.set_column(kept.schema.get_field_index("value"), "value", pc.binary_join(groups, ""))
        yield lines


def fasta_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``file, block, offset, line``: headers and joined lines of bases, in the order of ``offset`` within their byte range ``block``."""
    ship_package(spark)
    joined = placed_lines(spark, paths, lambda lines: lines.withColumn("value", F.rtrim("value", F.lit("\r"))).mapInArrow(_join_bases, lines.schema))
    return joined.select("file", F.col("range").alias("block"), F.col("at").alias("offset"), F.col("value").alias("line"))


def positioned_lines(lines: DataFrame) -> DataFrame:
    """Sequence lines with their contig and the 1-based position of their
    first base: ``contig, start, seq``.

    Inside a byte range, a window gives each line the last header before it
    and the bases since that header.  Lines before a range's first header
    continue the contig carried in from earlier ranges; the carried name and
    base count come from a table with one row per range.
    """
    is_header = F.col("line").startswith(">")
    d = lines.select("file", "block", "offset", "line", is_header.alias("hdr"),
                     F.when(is_header, F.regexp_extract(F.col("line"), r"^>(\S*)", 1)).alias("name"),
                     F.when(~is_header, F.length("line")).otherwise(0).alias("bases"))
    upto = Window.partitionBy("file", "block").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("grp", F.sum(F.col("hdr").cast("int")).over(upto))
    d = d.withColumn("name_in", F.last("name", ignorenulls=True).over(upto))
    before = Window.partitionBy("file", "block", "grp").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("bases_before", F.coalesce(F.sum("bases").over(before), F.lit(0)))

    ranges = d.groupBy("file", "block").agg(
        F.max(F.col("hdr").cast("int")).alias("has_hdr"),
        F.max_by("name", F.when(F.col("hdr"), F.col("offset"))).alias("last_name"),
        F.sum("bases").alias("total"),
        F.max("grp").alias("max_grp"),
    )
    tail = d.join(ranges.select("file", "block", "max_grp"), ["file", "block"]).filter(
        F.col("grp") == F.col("max_grp")).groupBy("file", "block").agg(F.sum("bases").alias("after_last"))
    ranges = ranges.join(tail, ["file", "block"])
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("hgrp", F.coalesce(F.sum("has_hdr").over(earlier), F.lit(0)))
    ranges = ranges.withColumn("carry_name", F.last("last_name", ignorenulls=True).over(earlier))
    ranges = ranges.withColumn("own_grp", F.col("hgrp") + F.col("has_hdr")).withColumn(
        "contrib", F.when(F.col("has_hdr") == 1, F.col("after_last")).otherwise(F.col("total")))
    in_group = Window.partitionBy("file", "own_grp").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("group_before", F.coalesce(F.sum("contrib").over(in_group), F.lit(0)))
    group_total = ranges.groupBy("file", F.col("own_grp").alias("hgrp")).agg(F.sum("contrib").alias("group_total"))
    ranges = ranges.join(group_total, ["file", "hgrp"], "left").withColumn(
        "carry_bases",
        F.when(F.col("has_hdr") == 1, F.coalesce(F.col("group_total"), F.lit(0))).otherwise(F.col("group_before")))
    carried = ranges.select("file", "block", "carry_name", "carry_bases")

    seq_lines = d.filter(~F.col("hdr") & (F.col("bases") > 0)).join(carried, ["file", "block"])
    first_part = F.col("grp") == 0
    contig = F.when(first_part, F.col("carry_name")).otherwise(F.col("name_in"))
    start = F.when(first_part, F.col("carry_bases") + F.col("bases_before")).otherwise(F.col("bases_before")) + 1
    return seq_lines.select(contig.alias("contig"), start.cast("bigint").alias("start"), F.col("line").alias("seq"))


def lines_to_tiles(pl: DataFrame, width: int = 1000) -> DataFrame:
    """Cut positioned lines into tiles of ``width`` bases."""
    end = F.col("start") + F.length("seq") - 1
    pieces = pl.select("contig", "start", "seq", F.explode(F.sequence(
        F.floor((F.col("start") - 1) / width), F.floor((end - 1) / width))).alias("tile"))
    lo = F.greatest(F.col("start"), F.col("tile") * width + 1)
    hi = F.least(F.col("start") + F.length("seq") - 1, (F.col("tile") + 1) * width)
    pieces = pieces.select("contig", "tile", lo.alias("lo"),
                           F.substring("seq", (lo - F.col("start") + 1).cast("int"), (hi - lo + 1).cast("int"))
                           .alias("piece"))
    tiles = pieces.groupBy("contig", "tile").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("lo", "piece"))), lambda x: x["piece"]), "")
        .alias("seq"))
    return tiles.select("contig", (F.col("tile") * width + 1).cast("bigint").alias("start_pos"), "seq")


def read_fasta(spark: SparkSession, paths: list[str], width: int = 1000) -> DataFrame:
    """FASTA files -> ``contig, start_pos, seq`` tiles of ``width`` bases."""
    return lines_to_tiles(positioned_lines(fasta_lines(spark, paths)), width)
