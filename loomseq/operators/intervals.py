"""Interval operations on 1-based closed coordinates.

Spark has no interval join: a plain range predicate compares every pair on a
contig.  ``overlap_join`` cuts both sides into fixed-width genome bins, joins
on ``(keys, bin)`` and emits each overlapping pair only in the bin that holds
the larger of the two starts, so no ``distinct`` is needed afterwards.  The
reference side (exons, transcript regions) is broadcast when its measured size
allows; otherwise the join is a shuffle on ``(keys, bin)`` and AQE splits
skewed bins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomseq.operators.common import broadcast_if_small

BIN_WIDTH = 4096


def with_bins(df: DataFrame, start: str, end: str, bin_col: str = "bin",
              width: int = BIN_WIDTH, keep_empty: bool = False) -> DataFrame:
    """One row per genome bin that the interval ``[start, end]`` touches
    (one row with a null bin for a null interval when ``keep_empty``)."""
    gen = F.explode_outer if keep_empty else F.explode
    return df.withColumn(bin_col, gen(F.sequence(F.floor(F.col(start) / width), F.floor(F.col(end) / width))))


def overlap_join(left: DataFrame, right: DataFrame, keys: list[str],
                 left_span: tuple[str, str], right_span: tuple[str, str],
                 width: int = BIN_WIDTH, broadcast_right: bool = True, how: str = "inner") -> DataFrame:
    """Pairs of ``left`` and ``right`` rows on equal ``keys`` sharing a base.

    Adds ``overlap`` (bases shared).  Column names other than ``keys`` must be
    distinct between the two sides.  With ``how="left"`` left rows without a
    partner (including rows with a null interval) are kept with nulls on the
    right; such a row can appear once per bin it touches, so callers fold the
    result with duplicate-insensitive aggregates.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    ls, le = left_span
    rs, re_ = right_span
    lb = with_bins(left, ls, le, "__lbin", width, keep_empty=how == "left").alias("__l")
    rb = with_bins(right, rs, re_, "__rbin", width)
    if broadcast_right:
        rb = broadcast_if_small(rb)
    rb = rb.alias("__r")

    def lc(c):
        return F.col(f"__l.`{c}`")

    def rc(c):
        return F.col(f"__r.`{c}`")

    cond = [lc(k) == rc(k) for k in keys] + [
        lc("__lbin") == rc("__rbin"),
        lc(ls) <= rc(re_),
        rc(rs) <= lc(le),
        F.floor(F.greatest(lc(ls), rc(rs)) / width) == lc("__lbin"),
    ]
    joined = lb.join(rb, _and(cond), how)
    out_cols = [lc(k).alias(k) for k in keys] + [lc(c).alias(c) for c in left.columns if c not in keys] + [
        rc(c).alias(c) for c in right.columns if c not in keys
    ]
    return joined.select(*out_cols).withColumn(
        "overlap", F.least(F.col(le), F.col(re_)) - F.greatest(F.col(ls), F.col(rs)) + 1
    )


def _and(conds):
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def merge_intervals(df: DataFrame, keys: list[str], start: str = "start",
                    end: str = "end") -> DataFrame:
    """Union of the intervals of each ``keys`` group as disjoint intervals.

    Overlapping or touching intervals merge.  The input is a reference table
    (exons, CDS, transcript spans), partitioned by its keys.
    """
    w = Window.partitionBy(*keys).orderBy(start, end)
    prev_end = F.max(end).over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = df.select(*keys, start, end).withColumn(
        "__new", F.when(prev_end.isNull() | (F.col(start) > prev_end + 1), 1).otherwise(0)
    )
    island = flagged.withColumn("__island", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return island.groupBy(*keys, "__island").agg(F.min(start).alias(start), F.max(end).alias(end)).drop("__island")
