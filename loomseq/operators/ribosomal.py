"""Reads of ribosomal origin, found by stretches of bases they share with ribosomal sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomseq.functions.reads import reverse_complement
from loomseq.operators.common import broadcast_if_small
from loomseq.operators.qc import genome_bases


def _stretches(text, k: int, step: int = 1) -> F.Column:
    """Every ``step``-th stretch of ``k`` bases of a text; none if it is shorter."""
    starts = F.when(F.length(text) >= k, F.sequence(F.lit(1), F.length(text) - k + 1, F.lit(step)))
    return F.transform(starts, lambda at: F.substr(text, at, F.lit(k)))


def ribosomal_stretches(intervals: DataFrame, tiles: DataFrame, k: int = 31) -> DataFrame:
    """The distinct stretches of ``k`` bases (``bases``) of the genome inside the
    intervals ``contig, start, end``, on both strands.

    Stretches with other letters than A, C, G and T, and those that no tile covers
    in full, are left out.
    """
    starts = intervals.filter(F.col("end") - F.col("start") + 1 >= k).select(
        "contig", F.explode(F.sequence("start", F.col("end") - k + 1)).alias("at")).distinct()
    found = genome_bases(starts, tiles.dropDuplicates(["contig", "start_pos"]), "at", k)
    return (found.filter(F.col("bases").rlike(f"^[ACGT]{{{k}}}$"))
            .select(F.explode(F.array("bases", reverse_complement(F.col("bases")))).alias("bases")).distinct())


def ribosomal_fragments(fragments: DataFrame, stretches: DataFrame, k: int = 31) -> DataFrame:
    """``sample, ordinal`` of the fragments with a mate that holds one of the stretches.

    Any ``k`` bases in a row hold a whole one of the read's seeds, which are half as
    long and lie end to end.  So few seeds are looked up for each read, and all of
    its stretches only if a seed is ribosomal.  Reads don't move for either lookup
    while the stretches are small enough to broadcast.
    """
    half = (k + 1) // 2
    seeds = stretches.select(F.explode(_stretches(F.col("bases"), half)).alias("seed")).distinct()
    mates = fragments.select("sample", "ordinal", F.explode(F.array("r1.seq", "r2.seq")).alias("seq")).filter(
        F.length("seq") >= k).withColumn("seq", F.upper("seq"))
    likely = mates.withColumn("seed", F.explode(_stretches(F.col("seq"), half, half))).join(
        broadcast_if_small(seeds), "seed", "left_semi").select("sample", "ordinal", "seq").distinct()
    return likely.withColumn("bases", F.explode(_stretches(F.col("seq"), k))).join(
        broadcast_if_small(stretches), "bases", "left_semi").select("sample", "ordinal").distinct()


def mark_ribosomal(fragments: DataFrame, stretches: DataFrame, k: int = 31) -> DataFrame:
    """The fragments with ``ribosomal``: whether either mate is of ribosomal origin."""
    found = ribosomal_fragments(fragments, stretches, k).withColumn("ribosomal", F.lit(True))
    return fragments.join(found, ["sample", "ordinal"], "left").withColumn("ribosomal", F.coalesce("ribosomal", F.lit(False)))
