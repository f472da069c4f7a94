"""How often exons that some transcripts skip are included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomseq.operators.common import broadcast_if_small
from loomseq.operators.qc import introns

EVENT = ["contig", "intron_start", "exon_start", "exon_end", "intron_end"]


def exon_events(transcripts: DataFrame) -> DataFrame:
    """Every three exons in a row of a transcript as one event: the middle exon and
    the intron that would skip it, with the smallest name among its genes."""
    exon = F.arrays_zip(F.col("exon_starts").alias("s"), F.col("exon_ends").alias("e"))
    middle = F.when(F.size("exons") > 2, F.sequence(F.lit(2), F.size("exons") - 1))
    rows = transcripts.select("gene", "contig", F.array_sort(exon).alias("exons")).select(
        "gene", "contig", F.explode(F.transform(middle, lambda i: F.slice("exons", i - 1, 3))).alias("x"))
    return rows.groupBy(
        "contig", (F.col("x")[0]["e"] + 1).alias("intron_start"), F.col("x")[1]["s"].alias("exon_start"),
        F.col("x")[1]["e"].alias("exon_end"), (F.col("x")[2]["s"] - 1).alias("intron_end")).agg(F.min("gene").alias("gene"))


def exon_inclusion(alignments: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Per sample and event, the unique reads across the introns on the left and on
    the right of the exon and across the one that skips it, and the inclusion.

    Inclusion is m / (m + skipping reads), where m is the mean of left and right.
    Events whose exon no read of any sample skips are left out, as are samples
    without a read on any of the three introns.  Reads are counted per intron before
    they meet the events.
    """
    reads = introns(alignments, unique_primary=False).filter(F.col("nh") == 1).groupBy(
        "sample", "contig", F.col("intron_start").alias("start"), F.col("intron_end").alias("end")).agg(F.count(F.lit(1)).alias("reads"))
    sides = F.array(*[F.struct(F.lit(side).alias("side"), start.alias("start"), end.alias("end")) for side, start, end in (
        ("left", F.col("intron_start"), F.col("exon_start") - 1),
        ("right", F.col("exon_end") + 1, F.col("intron_end")),
        ("skip", F.col("intron_start"), F.col("intron_end")))])
    parts = exon_events(transcripts).select(*EVENT, "gene", F.explode(sides).alias("i")).select(*EVENT, "gene", "i.*")
    found = reads.join(broadcast_if_small(parts), ["contig", "start", "end"])
    counts = found.groupBy("sample", *EVENT, "gene").agg(*[
        F.sum(F.when(F.col("side") == side, F.col("reads")).otherwise(0)).alias(f"{side}_reads") for side in ("left", "right", "skip")])
    skipped = found.filter(F.col("side") == "skip").select(*EVENT).distinct()
    m = (F.col("left_reads") + F.col("right_reads")) / 2
    return counts.join(broadcast_if_small(skipped), EVENT, "left_semi").select(
        "sample", *EVENT, "gene", "left_reads", "right_reads", "skip_reads", (m / (m + F.col("skip_reads"))).alias("inclusion"))
