"""Single-cell steps after counting: quality filter, saturation and principal components.

A cell is a sample.  Counts come as sparse ``(sample, gene, count)`` rows, so the
work follows the genes that were seen, not genes times cells.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomseq.operators.common import broadcast_if_small
from loomseq.operators.matrix import fill_zero_counts

# ----------------------------------------------------------------- quality filter

#: Makes the median absolute deviation of a normal distribution its standard deviation.
MAD_SCALE = 1.4826


def cell_report(counts: DataFrame, samples: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Every cell with ``total, genes, mito`` and the ``reasons`` to drop it (an
    empty list for cells to keep).

    A cell goes when its counts or its genes, on a log scale, lie more than
    ``deviations`` median absolute deviations below the median of all cells, or its
    mitochondrial share lies as far above.
    """
    seen = counts.filter("count > 0").groupBy("sample").agg(
        F.sum("count").alias("total"), F.count(F.lit(1)).alias("genes"),
        F.sum(F.when(F.upper("gene").startswith("MT-"), F.col("count")).otherwise(0)).alias("mito"))
    zero = F.lit(0).cast("bigint")
    cells = samples.select("sample").distinct().join(seen, "sample", "left").select(
        "sample", F.coalesce("total", zero).alias("total"), F.coalesce("genes", zero).alias("genes"),
        F.coalesce(F.col("mito") / F.col("total"), F.lit(0.0)).alias("mito"))
    values = {"total": F.log10(F.col("total") + 1), "genes": F.log10(F.col("genes") + 1), "mito": F.col("mito")}
    middle = cells.agg(*[F.median(v).alias(f"mid_{k}") for k, v in values.items()])
    spread = cells.join(F.broadcast(middle)).agg(*[(F.median(F.abs(v - F.col(f"mid_{k}"))) * MAD_SCALE * deviations).alias(f"far_{k}")
                                                   for k, v in values.items()])
    low = lambda k: values[k] < F.col(f"mid_{k}") - F.col(f"far_{k}")
    reasons = {"few fragments": low("total"), "few genes": low("genes"), "many mitochondrial fragments": values["mito"] > F.col("mid_mito") + F.col("far_mito")}
    return cells.join(F.broadcast(middle)).join(F.broadcast(spread)).select(
        "sample", "total", "genes", "mito", F.array_compact(F.array(*[F.when(far, text) for text, far in reasons.items()])).alias("reasons"))


def keep_cells(counts: DataFrame, report: DataFrame) -> DataFrame:
    """``sample, gene, count`` of the kept cells and the genes seen in any of them, 0 included."""
    kept = report.filter(F.size("reasons") == 0).select("sample")
    seen = counts.filter("count > 0").join(broadcast_if_small(kept), "sample")
    return fill_zero_counts(seen, kept, seen.select("gene"))


# ----------------------------------------------------------------- saturation

def log_not_drawn(count: Column, total: Column, drawn: Column) -> Column:
    """ln(C(total - count, drawn) / C(total, drawn)): the chance that ``drawn`` of
    ``total`` fragments hold none of a gene's ``count``; total - count >= drawn.

    Log-factorials of large totals agree in nearly all their digits, so their
    differences come from Stirling's series term by term, with ``log1p`` for the
    part that cancels.  Where few fragments are left over, the factorials are small
    or the chance is next to nothing, and the plain series is exact enough.
    """
    rest = total - drawn - count

    def remainder(x: Column) -> Column:
        return 1 / (12 * x) - 1 / (360 * x * x * x) + 1 / (1260 * x * x * x * x * x)

    def log_factorial(x: Column) -> Column:
        small = F.log(F.factorial(F.least(x, F.lit(20)).cast("int")).cast("double"))
        return F.when(x <= 20, small).otherwise(x * F.log(x) - x + 0.5 * F.log(2 * np.pi * x) + remainder(x))

    def falling(x: Column) -> Column:
        """ln(x! / (x - count)!) for x - count > 20."""
        left = x - count
        return count * F.log(x) - (left + 0.5) * F.log1p(-count / x) - count + remainder(x) - remainder(left)

    plain = log_factorial(total - drawn) + log_factorial(total - count) - log_factorial(total) - log_factorial(rest)
    return F.when(rest > 20, falling(total - drawn) - falling(total)).otherwise(plain)


def sequencing_saturation(counts: DataFrame, samples: DataFrame, step: int = 10) -> DataFrame:
    """``sample, percent, fragments, expected_genes``: genes expected among a share of the fragments.

    Genes with equal counts are equally likely to be missed, so only the distinct
    counts of a sample are worked out.
    """
    alike = counts.filter("count > 0").groupBy("sample", F.col("count").cast("double").alias("c")).agg(F.count(F.lit(1)).alias("n_genes"))
    total = F.sum(F.col("c") * F.col("n_genes")).over(Window.partitionBy("sample"))
    percent = F.explode(F.sequence(F.lit(step), F.lit(100), F.lit(step)))
    drawn = F.floor(F.col("total") * F.col("percent") / 100)
    depths = alike.withColumn("total", total).withColumn("percent", percent).withColumn("drawn", drawn)
    missed = F.when(F.col("total") - F.col("c") < F.col("drawn"), 0.0).otherwise(F.exp(log_not_drawn(F.col("c"), F.col("total"), F.col("drawn").cast("double"))))
    expected = depths.groupBy("sample", "percent").agg(F.first("drawn").alias("fragments"), F.sum((1 - missed) * F.col("n_genes")).alias("expected_genes"))
    every = samples.select("sample").distinct().withColumn("percent", percent)
    return every.join(expected, ["sample", "percent"], "left").select(
        "sample", "percent", F.coalesce("fragments", F.lit(0)).cast("bigint").alias("fragments"), F.coalesce("expected_genes", F.lit(0.0)).alias("expected_genes"))


# ----------------------------------------------------------------- principal components

#: Cells whose products are summed in one task at a time.
TILE = 1024
#: Genes that are multiplied at a time.
GENES = 512


def log_cpm(counts: DataFrame) -> DataFrame:
    """``sample, gene, value`` with value = ln(cpm + 1), for counts above 0."""
    total = F.sum("count").over(Window.partitionBy("sample"))
    return counts.filter("count > 0").select("sample", "gene", F.log1p(F.col("count") / total * 1e6).alias("value"))


def cell_products(values: DataFrame, cells: DataFrame, tile: int = TILE) -> DataFrame:
    """``i, tile, products``: for cell ``i``, the sums over genes of its value times that of each cell of a tile.

    ``cells`` numbers the samples (``sample, place``).  A gene's values are cut into
    tiles of cells; each pair of tiles is summed for itself, over a part of the
    genes in every task, so that memory doesn't grow with the number of cells.
    """
    placed = values.join(broadcast_if_small(cells), "sample").withColumn("tile", F.floor(F.col("place") / tile).cast("int"))
    slices = placed.groupBy("gene", "tile").agg(F.collect_list(F.struct((F.col("place") % tile).cast("int").alias("at"), "value")).alias("x"))
    others = slices.select("gene", F.col("tile").alias("other"), F.col("x").alias("y"))
    pairs = slices.join(others, "gene").select("tile", "other", "x", "y")

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((tile, tile))
        now = None

        def rows() -> pa.RecordBatch:
            used = np.flatnonzero(sums.any(axis=1))
            return pa.RecordBatch.from_arrays(
                [pa.array(now[0] * tile + used, pa.int32()), pa.array(np.full(len(used), now[1]), pa.int32()),
                 pa.array(list(sums[used]), pa.list_(pa.float64()))], ["i", "tile", "products"])

        def dense(part: pa.Array) -> np.ndarray:
            out, entries = np.zeros((len(part), tile)), part.flatten()
            out[np.repeat(np.arange(len(part)), part.value_lengths().to_numpy()), entries.field("at").to_numpy()] = entries.field("value").to_numpy()
            return out

        for batch in batches:
            pair = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()], axis=1)
            cuts = np.flatnonzero(np.any(pair[1:] != pair[:-1], axis=1)) + 1
            for start, end in zip(np.append(0, cuts), np.append(cuts, len(pair))):
                if now is not None and now != tuple(pair[start]):
                    yield rows()
                    sums[:] = 0
                now = tuple(pair[start])
                for at in range(start, end, GENES):
                    part = batch.slice(at, min(GENES, end - at))
                    sums += dense(part.column(2)).T @ dense(part.column(3))
        if now is not None:
            yield rows()

    def added(rows: pa.Table) -> pa.Table:
        total = np.zeros(tile)
        for row in rows["products"]:
            total += row.values.to_numpy()
        return pa.table({"i": rows["i"].slice(0, 1), "tile": rows["tile"].slice(0, 1), "products": pa.array([total], pa.list_(pa.float64()))})

    kind = "i int, tile int, products array<double>"
    return pairs.sortWithinPartitions("tile", "other").mapInArrow(products, kind).groupBy("i", "tile").applyInArrow(added, kind)


def principal_components(counts: DataFrame, components: int = 10, tile: int = TILE) -> DataFrame:
    """``sample, component, score, variance_share`` of the cells' centred ln(cpm + 1) profiles.

    Cells meet as sums of products over genes, which Spark works out.  Only this
    cell-by-cell table reaches the driver (8 bytes per pair of cells, 0.8 GB for
    10,000 cells); subtracting the means of its rows and columns is the same as
    centring every gene first.  Its eigenvectors are the cells' scores.
    """
    spark = counts.sparkSession
    values = log_cpm(counts)
    names = sorted((r["sample"] for r in values.select("sample").distinct().toLocalIterator()), key=lambda s: s.encode())
    kind = "sample string, component int, score double, variance_share double"
    if len(names) < 2:
        return spark.createDataFrame([], kind)
    cells = spark.createDataFrame([(s, i) for i, s in enumerate(names)], "sample string, place int")
    products = np.zeros((len(names), -(-len(names) // tile) * tile))
    for row in cell_products(values, cells, tile).toLocalIterator():
        products[row["i"], row["tile"] * tile:(row["tile"] + 1) * tile] = row["products"]
    products = products[:, :len(names)]
    products -= products.mean(axis=0)
    products -= products.mean(axis=1)[:, None]
    variance, directions = np.linalg.eigh((products + products.T) / 2)
    share = variance[::-1] / max(np.trace(products), np.finfo(float).tiny)
    rows = []
    for k in range(min(components, int((share > 1e-9).sum()))):
        score = directions[:, -1 - k] * np.sqrt(variance[-1 - k])
        first = score[np.abs(score) > 1e-6 * np.abs(score).max()][0]
        rows += [(name, k + 1, float(s), float(share[k])) for name, s in zip(names, score * np.sign(first))]
    return spark.createDataFrame(rows, kind)
