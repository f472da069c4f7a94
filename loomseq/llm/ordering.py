"""Running totals over long orderings, without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one window partition holds on average.
BLOCK_ROWS = 1 << 15


def blocks_for(rows: int) -> int:
    """Number of blocks that keeps blocks of ``rows`` evenly spread rows small."""
    return max(1, -(-rows // BLOCK_ROWS))


def running_total(df: DataFrame, keys: list[str], block: Column, order: list[Column],
                  value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over this row and all earlier ones of its ``keys``.

    Rows are ordered by ``block``, then ``order``.  Totals of whole blocks are
    summed on a small table, so that only the rows of one block meet in a task.
    Keys may be null; null keys form one group.
    """
    held = df.withColumn("_block", block)
    sums = held.groupBy(*keys, "_block").agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*[F.col(k).alias(f"_key_{k}") for k in keys], F.col("_block").alias("_of"),
                          F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    same = F.col("_block") == F.col("_of")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_key_{k}"))
    within = Window.partitionBy(*keys, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (held.join(offsets, same)
            .withColumn(out, F.col("_offset") + F.sum(value).over(within))
            .drop("_block", "_of", "_offset", *[f"_key_{k}" for k in keys]))
