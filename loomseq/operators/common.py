"""Plan-level helpers shared by the operators.

* ``broadcast_if_small`` broadcasts a reference side only after checking its
  row count, and otherwise leaves the join to a shuffle (with AQE's skew
  handling).
* ``running_sum`` and ``first_n_per_group`` compute per-group prefix sums and
  per-group heads without sorting a whole group in one task: rows are cut into
  ordinal blocks, block totals are prefixed on a small table, and only a block
  is ever sorted by one task.  A group holding a third of all rows still
  spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Reference tables with at most this many rows and bytes are broadcast to
# every task.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 256 * 1024 * 1024

# Rows per ordinal block in the two-level prefix computations.
ORDINAL_BLOCK = 1 << 16


_MEASURED: dict[tuple[str, int], tuple[int, int]] = {}


def measure(df: DataFrame) -> tuple[int, int]:
    """Rows and approximate bytes (string lengths plus 8 bytes per other
    value) of a reference-sized table, in one aggregation."""
    key = (df.sparkSession.sparkContext.applicationId, df.semanticHash())
    if key not in _MEASURED:
        widths = [F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)) if f.dataType.typeName() == "string"
                  else F.lit(8) for f in df.schema.fields]
        row_bytes = widths[0]
        for w in widths[1:]:
            row_bytes = row_bytes + w
        r = df.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(row_bytes), F.lit(0)).alias("b")).first()
        _MEASURED[key] = (int(r["n"]), int(r["b"]))
    return _MEASURED[key]


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT,
                       byte_limit: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """``broadcast(df)`` when its measured rows and bytes are within the
    limits, else ``df`` (the join then shuffles and AQE handles skew).

    The measurement runs on the (reference-sized) input, so the decision rests
    on a measured size, never an assumption.  It is remembered per application
    and plan, so a job joining the same annotation several times measures it
    once.
    """
    n, b = measure(df)
    return F.broadcast(df) if n <= limit and b <= byte_limit else df


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-spread rows that are about to expand or feed CPU-heavy kernels
    (tiles into k-mers, reads into seeds, reads into adapter alignment).  The
    partition count is explicit, because adaptive coalescing sizes partitions
    by their input, not by the work that follows."""
    spark = df.sparkSession
    n = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(n, *keys) if keys else df.repartition(n)


def running_sum(df: DataFrame, keys: list[str], order: str, value: str,
                out: str = "cum_before", block: int = ORDINAL_BLOCK) -> DataFrame:
    """Add ``out`` = sum of ``value`` over earlier rows of the same ``keys``
    group in ascending ``order`` (a non-negative integer, unique per group)."""
    blk = "__blk"
    with_blk = df.withColumn(blk, F.floor(F.col(order) / block))
    totals = with_blk.groupBy(*keys, blk).agg(F.sum(value).alias("__blk_total"))
    w_blocks = Window.partitionBy(*keys).orderBy(blk)
    offsets = totals.withColumn(
        "__blk_offset",
        F.coalesce(F.sum("__blk_total").over(w_blocks.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("__blk_total")
    w_rows = Window.partitionBy(*keys, blk).orderBy(order)
    inner = F.coalesce(F.sum(value).over(w_rows.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (
        with_blk.join(offsets, [*keys, blk])
        .withColumn(out, (F.col("__blk_offset") + inner).cast("bigint"))
        .drop(blk, "__blk_offset")
    )


def first_n_per_group(df: DataFrame, keys: list[str], order: str, n: int,
                      block: int = ORDINAL_BLOCK) -> DataFrame:
    """Rows among the first ``n`` of their ``keys`` group by ascending ``order``
    (unique per group).  The limit is part of the operator's definition."""
    ranked = running_sum(df.withColumn("__one", F.lit(1)), keys, order, "__one", "__rank0", block)
    return ranked.filter(F.col("__rank0") < n).drop("__one", "__rank0")
