"""Read depth along the genome and along transcripts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomseq.functions.sam import aligned_blocks, nh_tag
from loomseq.operators.intervals import overlap_join
from loomseq.operators.qc import PRIMARY_EXCLUDE
from loomseq.sources.annotation import transcripts
from loomseq.sources.sam import with_sample

#: Genome positions whose depth changes are summed in one window.
SWEEP_WIDTH = 1 << 16


def aligned_bases(alignments: DataFrame, unique: bool = False) -> DataFrame:
    """``sample, contig, b_start, b_end``: stretches of aligned bases (M, =, X)
    of the distinct primary mapped rows, only those with NH 1 if ``unique``."""
    rows = with_sample(alignments).filter((F.col("flag").bitwiseAND(4 | PRIMARY_EXCLUDE) == 0) & (F.col("cigar") != "*"))
    if unique:
        rows = rows.filter(nh_tag("tags") == 1)
    return rows.select("sample", F.col("rname").alias("contig"), F.explode(aligned_blocks("pos", "cigar", with_deletions=False)).alias("b")).select(
        "sample", "contig", F.col("b.start").alias("b_start"), F.col("b.end").alias("b_end"))


def depth_runs(stretches: DataFrame) -> DataFrame:
    """``sample, contig, start_pos, end_pos, depth``: the longest runs of equal
    depth above 0.

    A sweep over the places where the depth changes: a stretch adds 1 at its
    start and takes it away after its end.  Changes are summed per place before
    the shuffle, and places without a net change vanish, so touching runs always
    differ.  The sum and the next place are carried from one part of the genome to
    the next on a small table; only the places of one part meet in a window.
    """
    change = F.explode(F.array(F.struct(F.col("b_start").alias("pos"), F.lit(1).alias("by")),
                               F.struct((F.col("b_end") + 1).alias("pos"), F.lit(-1).alias("by"))))
    places = (stretches.select("sample", "contig", change.alias("c")).groupBy("sample", "contig", F.col("c.pos").alias("pos"))
              .agg(F.sum("c.by").alias("by")).filter("by != 0").withColumn("part", F.floor(F.col("pos") / SWEEP_WIDTH)))
    parts = places.groupBy("sample", "contig", "part").agg(F.sum("by").alias("sum"), F.min("pos").alias("first"))
    along = Window.partitionBy("sample", "contig").orderBy("part")
    carried = parts.select(
        "sample", "contig", "part", F.lead("first").over(along).alias("next_first"),
        F.coalesce(F.sum("sum").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    within = Window.partitionBy("sample", "contig", "part").orderBy("pos")
    return places.join(carried, ["sample", "contig", "part"]).select(
        "sample", "contig", F.col("pos").alias("start_pos"), (F.coalesce(F.lead("pos").over(within), "next_first") - 1).alias("end_pos"),
        (F.col("before") + F.sum("by").over(within)).alias("depth")).filter("depth > 0")


def bedgraph_lines(runs: DataFrame) -> DataFrame:
    """``sample, contig, start_pos, line`` with the browser's 0-based start."""
    return runs.select("sample", "contig", "start_pos", F.concat_ws("\t", "contig", F.col("start_pos") - 1, "end_pos", "depth").alias("line"))


# ----------------------------------------------------------------- transcripts

def longest_transcripts(refflat: DataFrame, min_length: int = 100) -> DataFrame:
    """One transcript per gene name: that with most exon bases, ties by name,
    contig and start; those under ``min_length`` bases are left out."""
    bases = F.aggregate(F.zip_with("exon_starts", "exon_ends", lambda s, e: e - s + 1), F.lit(0).cast("bigint"), lambda a, n: a + n)
    tx = transcripts(refflat).withColumn("length", bases)
    best = tx.groupBy("gene").agg(F.min_by(F.struct("contig", "strand", "length", "exon_starts", "exon_ends"),
                                           F.struct(-F.col("length"), "tx", "contig", "tx_start")).alias("t"))
    return best.select("gene", "t.*").filter(F.col("length") >= min_length)


def gene_body_coverage(alignments: DataFrame, refflat: DataFrame, bins: int = 100) -> DataFrame:
    """``sample, bin, transcripts, coverage``: mean coverage from the 5' end
    (bin 0) to the 3' end of the longest transcripts, 1 on average.

    Each exon knows how many exon bases precede it from the 5' end, so an aligned
    stretch inside it becomes a range of offsets, which is cut at the bins'
    borders.  Every transcript with a base weighs the same, whatever its depth.
    """
    tx = longest_transcripts(refflat)
    sizes = F.zip_with("exon_starts", "exon_ends", lambda s, e: e - s + 1)
    upto = lambda i: F.aggregate(F.slice("sizes", 1, i), F.lit(0).cast("bigint"), lambda a, n: a + n)
    exons = tx.withColumn("sizes", sizes).select("gene", "contig", "strand", "length", F.explode(F.transform("exon_starts", lambda s, i: F.struct(
        s.alias("start"), F.get("exon_ends", i).alias("end"), upto(i).alias("before")))).alias("e")
    ).select("gene", "contig", "strand", "length", F.col("e.start").alias("e_start"), F.col("e.end").alias("e_end"), F.col("e.before").alias("e_before"))
    hits = overlap_join(aligned_bases(alignments, unique=True), exons, ["contig"], ("b_start", "b_end"), ("e_start", "e_end"))
    left = F.col("e_before") + F.greatest("b_start", "e_start") - F.col("e_start")
    first = F.when(F.col("strand") == "-", F.col("length") - left - F.col("overlap")).otherwise(left)
    offsets = hits.select("sample", "gene", "length", first.alias("first"), (first + F.col("overlap") - 1).alias("last"))
    spans = offsets.groupBy("sample", "gene", "length", "first", "last").agg(F.count(F.lit(1)).alias("times"))
    bin_of = lambda offset: F.expr(f"{offset} * {bins} div length")
    from_offset = lambda b: F.ceil(b * F.col("length") / bins)
    b = F.col("bin")
    bases = F.least(from_offset(b + 1) - 1, "last") - F.greatest(from_offset(b), "first") + 1
    per_bin = (spans.withColumn("bin", F.explode(F.sequence(bin_of("first"), bin_of("last")))).groupBy("sample", "gene", "bin")
               .agg(F.sum(bases * F.col("times")).alias("bases")))
    share = F.col("bases") / F.sum("bases").over(Window.partitionBy("sample", "gene"))
    shares = per_bin.withColumn("share", share)
    transcripts_of = shares.groupBy("sample").agg(F.count_distinct("gene").alias("transcripts"))
    sums = shares.groupBy("sample", "bin").agg(F.sum("share").alias("share"))
    every = transcripts_of.select("sample", "transcripts", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)).cast("array<bigint>")).alias("bin"))
    return every.join(sums, ["sample", "bin"], "left").select(
        "sample", F.col("bin").cast("int").alias("bin"), "transcripts", (F.coalesce("share", F.lit(0.0)) * bins / F.col("transcripts")).alias("coverage"))
