"""Long count tables, their wide (gene x sample) forms and normalisation.

The long ``(sample, gene, count)`` table is the primary result.  Wide forms
are built per gene from a map of its samples, so any number of samples works
(no ``pivot`` value limit) and no gene row is assembled on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomseq.operators.common import broadcast_if_small
from loomseq.sinks.text import write_sorted_file


def fill_zero_counts(counts: DataFrame, samples: DataFrame, genes: DataFrame) -> DataFrame:
    """Every ``(sample, gene)`` of the sample and gene lists, 0 when uncounted.

    The result is by definition the product of the two lists.  The gene list
    is reference data: it is gathered into one sorted array, attached to each
    sample and exploded there, so each sample's rows are made where the
    sample is.
    """
    gene_list = genes.select("gene").distinct().agg(F.array_sort(F.collect_list("gene")).alias("__genes"))
    grid = samples.select("sample").distinct().join(F.broadcast(gene_list), how="inner", on=F.lit(True)).select(
        "sample", F.explode("__genes").alias("gene"))
    return grid.join(counts.select("sample", "gene", "count"), ["sample", "gene"], "left").select(
        "sample", "gene", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")
    )


def collect_by_gene(counts: DataFrame) -> DataFrame:
    """Per gene, a map from sample to count, its size and total."""
    return counts.groupBy("gene").agg(
        F.map_from_entries(F.collect_list(F.struct("sample", F.col("count").cast("bigint")))).alias("counts"),
        F.count(F.lit(1)).cast("int").alias("samples"),
        F.sum("count").cast("bigint").alias("total"),
    )


def sample_list(samples: DataFrame) -> DataFrame:
    """A one-row table holding the sorted array of all samples."""
    return samples.select("sample").distinct().agg(F.array_sort(F.collect_list("sample")).alias("samples"))


def expression_arrays(counts: DataFrame, samples: DataFrame, name_col: str = "gene",
                      value_col: str = "count") -> DataFrame:
    """One row per name: the sample list and the value of each sample (null
    where no row exists), aligned with the list.

    Cells carry their sample's place in the list and are sorted once per name,
    so the work grows with the number of samples, not with its square.
    """
    lst = sample_list(samples)
    places = lst.select(F.posexplode("samples").alias("place", "sample"))
    cell = F.struct("place", F.col(value_col).cast("bigint").alias("value"))
    by_name = counts.join(broadcast_if_small(places), "sample").groupBy(name_col).agg(F.collect_list(cell).alias("cells"))
    absent = F.transform(F.array_except(F.sequence(F.lit(0), F.size("samples") - 1), F.col("cells.place")),
                         lambda i: F.struct(i.alias("place"), F.lit(None).cast("bigint").alias("value")))
    return by_name.join(F.broadcast(lst), how="inner", on=F.lit(True)).select(
        name_col, "samples", F.sort_array(F.concat("cells", absent))["value"].alias("values"))


def normalize_cpm(counts: DataFrame) -> DataFrame:
    """Counts per million of the sample's total; null when the total is 0."""
    totals = counts.groupBy("sample").agg(F.sum("count").alias("__total"))
    return counts.join(totals, "sample").select(
        "sample", "gene", "count",
        F.when(F.col("__total") > 0, F.col("count") / F.col("__total") * F.lit(1_000_000.0)).alias("cpm"),
    )


def top_per_sample(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` genes with most fragments per sample; ties by gene name.

    The input holds at most one row per (sample, gene), so a sample's window
    is bounded by the number of annotated genes, whatever the read volume.
    """
    w = Window.partitionBy("sample").orderBy(F.col("count").desc(), F.col("gene").asc())
    totals = counts.groupBy("sample").agg(F.sum("count").alias("__total"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.join(totals, "sample").select(
        "sample", F.col("rank").cast("int").alias("rank"), "gene", "count",
        (F.col("count") / F.col("__total")).alias("share"),
    )


def csv_field(c):
    """A CSV field: quoted with doubled quotes when it holds a comma, a quote
    or a line break."""
    needs = c.rlike('[,"\\r\\n]')
    return F.when(needs, F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(c)


def matrix_lines(long: DataFrame, samples: DataFrame, name_col: str = "name",
                 value_col: str = "value") -> DataFrame:
    """CSV lines of a name-by-sample matrix: ``(line_no, line)``.

    Line 0 is the header (empty first field, then samples ascending); then one
    line per name ascending, an empty field where a cell is absent.  Only the
    names are numbered in one window, never whole lines.
    """
    arr = expression_arrays(long.withColumnRenamed(name_col, "__name"), samples, "__name", value_col)
    body = arr.select(
        "__name",
        F.concat_ws(",", csv_field(F.col("__name")),
                    F.array_join(F.transform("values", lambda v: F.coalesce(v.cast("string"), F.lit(""))), ",", ""))
        .alias("line"),
    )
    ranks = long.select(F.col(name_col).alias("__ranked")).distinct().withColumn(
        "line_no", F.row_number().over(Window.orderBy(F.col("__ranked").cast("binary"))).cast("bigint"))
    body = body.join(broadcast_if_small(ranks), F.col("__name") == F.col("__ranked")).select("line_no", "line")
    lst = sample_list(samples)
    header = lst.select(
        F.lit(0).cast("bigint").alias("line_no"),
        F.concat(F.lit(","), F.array_join(F.transform("samples", csv_field), ",")).alias("line"),
    )
    return header.unionByName(body)


def write_matrix_csv(lines: DataFrame, path: str) -> None:
    """Write matrix lines as the CSV file ``path``, in line order."""
    write_sorted_file(lines, ["line_no"], path)
