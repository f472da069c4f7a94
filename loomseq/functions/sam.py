"""SAM helpers: flag bits, optional tags and CIGAR expansion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# SAM flag bits by name, in bit order (SAM specification, section 1.4).
FLAG_BITS = {
    "paired": 1,
    "proper_pair": 2,
    "unmapped": 4,
    "mate_unmapped": 8,
    "reverse": 16,
    "mate_reverse": 32,
    "first": 64,
    "second": 128,
    "secondary": 256,
    "qc_fail": 512,
    "duplicate": 1024,
    "supplementary": 2048,
}


def flag_set(flag, bit: int) -> Column:
    """True when ``bit`` is set in the flag."""
    return (_col(flag).bitwiseAND(F.lit(bit))) != 0


def tag_int(tags, tag: str) -> Column:
    """Integer value of a ``XX:i:n`` optional field wherever it stands, or null."""
    raw = F.regexp_extract(_col(tags), r"(?:^|\t)" + tag + r":i:(-?[0-9]+)", 1)
    return F.when(raw != "", raw.cast("int"))


def nh_tag(tags) -> Column:
    """Number of reported loci (``NH:i:``), 1 when the tag is absent."""
    return F.coalesce(tag_int(tags, "NH"), F.lit(1))


def _ops(cigar) -> Column:
    """``array<struct<len:bigint, op:string>>`` of the CIGAR's operations."""
    c = _col(cigar)
    lens = F.regexp_extract_all(c, F.lit(r"([0-9]+)[MIDNSHP=X]"), 1)
    ops = F.regexp_extract_all(c, F.lit(r"[0-9]+([MIDNSHP=X])"), 1)
    return F.transform(
        F.arrays_zip(lens.alias("l"), ops.alias("o")),
        lambda x: F.struct(x["l"].cast("bigint").alias("len"), x["o"].alias("op")),
    )


def cigar_length(cigar, ops: str) -> Column:
    """Sum of the lengths of the given CIGAR operations; null for ``*``."""
    c = _col(cigar)
    total = F.aggregate(
        _ops(c),
        F.lit(0).cast("bigint"),
        lambda acc, x: acc + F.when(F.lit(ops).contains(x["op"]), x["len"]).otherwise(0),
    )
    return F.when(c != "*", total)


_BLOCK = "array<struct<start:bigint,end:bigint>>"


def aligned_blocks(pos, cigar, with_deletions: bool = True) -> Column:
    """Reference blocks of an alignment, 1-based closed, in order.

    M, = and X (and D when ``with_deletions``) consume the reference inside a
    block; N and, without ``with_deletions``, D skip the reference and end the
    block; I, S, H and P consume none.  ``100, 5S20M100N25M`` gives
    ``[(100, 119), (220, 244)]``.
    """
    inside = "M=XD" if with_deletions else "M=X"
    empty = F.array().cast(_BLOCK)
    start = F.struct(_col(pos).cast("bigint").alias("ref"), empty.alias("blocks"))

    def step(acc, x):
        ln = x["len"]
        ref = acc["ref"]
        blocks = acc["blocks"]
        n = F.size(blocks)
        last = F.element_at(blocks, -1)
        grown = F.when(
            (n > 0) & (last["end"] + 1 == ref),
            F.concat(
                F.slice(blocks, 1, n - 1),
                F.array(F.struct(last["start"].alias("start"), (ref + ln - 1).alias("end"))),
            ),
        ).otherwise(F.concat(blocks, F.array(F.struct(ref.alias("start"), (ref + ln - 1).alias("end")))))
        consumes = F.lit("M=XDN").contains(x["op"])
        return F.struct(
            (ref + F.when(consumes, ln).otherwise(0)).alias("ref"),
            F.when(F.lit(inside).contains(x["op"]) & (ln > 0), grown).otherwise(blocks).alias("blocks"),
        )

    c = _col(cigar)
    return F.when(c != "*", F.aggregate(_ops(c), start, step)["blocks"])


def cigar_introns(pos, cigar) -> Column:
    """Introns (N operations) as 1-based closed ``(start, end)`` pairs; D joins
    blocks, so an intron spans from the base after the preceding block to the
    base before the next."""
    empty = F.array().cast(_BLOCK)
    start = F.struct(_col(pos).cast("bigint").alias("ref"), empty.alias("introns"))

    def step(acc, x):
        ln = x["len"]
        ref = acc["ref"]
        consumes = F.lit("M=XDN").contains(x["op"])
        added = F.concat(acc["introns"], F.array(F.struct(ref.alias("start"), (ref + ln - 1).alias("end"))))
        return F.struct(
            (ref + F.when(consumes, ln).otherwise(0)).alias("ref"),
            F.when((x["op"] == "N") & (ln > 0), added).otherwise(acc["introns"]).alias("introns"),
        )

    c = _col(cigar)
    return F.when(c != "*", F.aggregate(_ops(c), start, step)["introns"])
