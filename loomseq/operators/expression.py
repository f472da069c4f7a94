"""Genes whose expression differs between two groups of cells."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomseq.operators.common import broadcast_if_small
from loomseq.session import shared_root

RESULT = "gene string, mean_a double, mean_b double, log2_fold double, p_value double, adjusted_p double"


def _two_sided(z: pa.Array) -> pa.Array:
    """How likely a normal value lies at least as far from 0 as ``z``."""
    return pa.array([math.erfc(abs(x) / math.sqrt(2)) for x in z.to_pylist()], pa.float64())


def adjusted(tests: DataFrame) -> DataFrame:
    """``gene, p_value`` with the Benjamini-Hochberg adjustment over all genes (one row each)."""
    up = Window.orderBy("p_value").rangeBetween(Window.unboundedPreceding, 0)
    down = Window.orderBy(F.desc("p_value")).rangeBetween(Window.unboundedPreceding, 0)
    return (tests.withColumn("raised", F.col("p_value") * F.count(F.lit(1)).over(Window.partitionBy()) / F.count(F.lit(1)).over(up))
            .select("gene", F.least(F.min("raised").over(down), F.lit(1.0)).alias("adjusted_p")))


def differential_expression(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """One row per gene seen in any grouped cell: ``mean_a, mean_b`` (counts per million),
    ``log2_fold`` of b over a, and the p-value of a rank-sum test, plain and adjusted.

    ``groups`` (sample, group) holds the caller's choice, ``A`` or ``B``.  Cells without
    counts are left out; if a group has none left there are no rows.  Counts stay
    sparse: of the cells without a gene only the number matters, as they share its
    lowest rank.  Equal values are counted before they are ranked, so a gene seen
    everywhere at one level costs one row.
    """
    spark = counts.sparkSession
    shared_root(spark)
    seen = counts.filter("count > 0").groupBy("sample", "gene").agg(F.sum("count").alias("count"))
    cells = seen.groupBy("sample").agg(F.sum("count").alias("total")).join(
        groups.filter(F.col("group").isin("A", "B")).select("sample", "group").distinct(), "sample")
    n = {r["group"]: r["count"] for r in cells.groupBy("group").count().collect()}
    if len(n) < 2:
        return spark.createDataFrame([], RESULT)
    n_a, n_b = F.lit(float(n["A"])), F.lit(float(n["B"]))
    every = n_a + n_b

    share = F.col("count") / F.col("total")
    in_group = lambda g: F.when(F.col("group") == g, 1).otherwise(0)
    levels = seen.join(broadcast_if_small(cells), "sample").groupBy("gene", share.alias("level")).agg(
        F.sum(in_group("A")).cast("double").alias("a"), F.sum(in_group("B")).cast("double").alias("b"))
    missing = levels.groupBy("gene").agg((n_a - F.sum("a")).alias("a"), (n_b - F.sum("b")).alias("b")).select(
        "gene", F.lit(0.0).alias("level"), "a", "b")
    tied = F.col("a") + F.col("b")
    below = F.coalesce(F.sum(tied).over(Window.partitionBy("gene").orderBy("level").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    ranked = levels.unionByName(missing).withColumn("rank", below + (tied + 1) / 2)
    sums = ranked.groupBy("gene").agg(
        (F.sum(F.col("a") * F.col("level")) / n_a * 1e6).alias("mean_a"), (F.sum(F.col("b") * F.col("level")) / n_b * 1e6).alias("mean_b"),
        F.sum(F.col("a") * F.col("rank")).alias("ranks"), F.sum(tied * tied * tied - tied).alias("ties"))

    variance = n_a * n_b / 12 * (every + 1 - F.col("ties") / (every * (every - 1)))
    z = (F.col("ranks") - n_a * (every + 1) / 2) / F.sqrt(variance)
    all_equal = F.col("ties") == every * every * every - every
    tests = sums.select(
        "gene", "mean_a", "mean_b", F.log2((F.col("mean_b") + 1) / (F.col("mean_a") + 1)).alias("log2_fold"),
        F.arrow_udf(_two_sided, "double")(F.when(all_equal, 0.0).otherwise(z)).alias("p_value")).checkpoint()
    return tests.join(adjusted(tests), "gene")
