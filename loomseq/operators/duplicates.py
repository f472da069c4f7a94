"""Copies of one molecule among the alignments.

Fragments of a sample that map to the same ends come from one molecule that was
copied before sequencing.  The best of them stays, the others are duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomseq.functions.names import sample_name
from loomseq.functions.sam import FLAG_BITS, cigar_length, flag_set
from loomseq.sources.sam import with_sample

FRAGMENT = ["sample", "qname"]
_NOT_PRIMARY = FLAG_BITS["unmapped"] | FLAG_BITS["secondary"] | FLAG_BITS["supplementary"]


def five_prime_end() -> F.Column:
    """Where the read's 5' end would lie on the reference if its clipped bases were aligned."""
    def clipped(pattern: str) -> F.Column:
        return F.coalesce(cigar_length(F.regexp_extract("cigar", pattern, 1), "SH"), F.lit(0))

    last = F.col("pos") + F.coalesce(cigar_length("cigar", "MDN=X"), F.lit(1)) - 1
    return (F.when(flag_set("flag", FLAG_BITS["reverse"]), last + clipped("((?:[0-9]+[SH])*)$"))
            .otherwise(F.col("pos") - clipped("^((?:[0-9]+[SH])*)"))).cast("bigint")


def fragment_ends(alignments: DataFrame) -> DataFrame:
    """``sample, qname, ends, mapq``: the set of ends of each fragment's primary
    mapped rows, in a fixed order, and the best mapping quality among them."""
    strand = F.when(flag_set("flag", FLAG_BITS["reverse"]), "-").otherwise("+")
    end = F.struct(F.col("rname").alias("contig"), strand.alias("strand"), five_prime_end().alias("position"))
    return (with_sample(alignments).filter(F.col("flag").bitwiseAND(_NOT_PRIMARY) == 0)
            .groupBy(*FRAGMENT).agg(F.array_sort(F.collect_set(end)).alias("ends"), F.max("mapq").alias("mapq")))


def find_duplicates(ends: DataFrame) -> DataFrame:
    """``sample, qname, copies, duplicate`` from the rows of ``fragment_ends``.

    ``copies`` counts the fragments with the same ends, itself included.  The copy
    with the best mapping quality, then the smallest name, is no duplicate.  Copies
    are counted before they are shuffled, and only groups of two and more are joined
    back, so a place with very many copies costs one row until then.
    """
    place = ["sample", "ends"]
    groups = ends.groupBy(*place).agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct((-F.col("mapq")).alias("worse"), "qname"))["qname"].alias("best"))
    return ends.join(groups.filter(F.col("copies") > 1), place, "left").select(
        *FRAGMENT, F.coalesce("copies", F.lit(1)).cast("bigint").alias("copies"),
        F.coalesce(F.col("qname") != F.col("best"), F.lit(False)).alias("duplicate"))


def flag_duplicates(alignments: DataFrame, found: DataFrame) -> DataFrame:
    """All alignment rows, with the duplicate bit set on every row of a duplicate
    and cleared on all others, whatever an earlier run had marked."""
    bit = FLAG_BITS["duplicate"]
    marked = found.filter("duplicate").select(F.col("sample").alias("__sample"), F.col("qname").alias("__qname"))
    rows = alignments.withColumn("__of", sample_name("chunk"))
    joined = rows.join(marked, (F.col("__of") == F.col("__sample")) & (F.col("qname") == F.col("__qname")), "left")
    others = F.col("flag").bitwiseAND(~bit)
    flag = F.when(F.col("__qname").isNotNull(), others.bitwiseOR(bit)).otherwise(others)
    return joined.withColumn("flag", flag.cast("int")).select(*alignments.columns)
