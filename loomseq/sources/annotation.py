"""Gene annotation sources: GTF features and refFlat transcript models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GTF_COLUMNS = ["contig", "source", "feature", "start_pos", "end_pos", "score", "strand", "frame", "attributes"]


def read_gtf(spark: SparkSession, path: str) -> DataFrame:
    """GTF text files -> one row per feature with the nine GTF fields.

    Comment lines (``#``) are skipped.  Lines are split on tabs with
    ``read.text`` so that quotes inside attributes are kept as they are.
    """
    lines = spark.read.text(path).filter(~F.col("value").startswith("#") & (F.length("value") > 0))
    parts = F.split(F.col("value"), "\t", -1)
    cols = [parts.getItem(i).alias(name) for i, name in enumerate(GTF_COLUMNS)]
    df = lines.select(*cols)
    return df.withColumn("start_pos", F.col("start_pos").cast("bigint")).withColumn(
        "end_pos", F.col("end_pos").cast("bigint")
    )


def gtf_attribute(attributes, key: str):
    """Value of one ``key value;`` attribute; quotes optional, any white space
    around keys, values and separators."""
    pattern = r'(?:^|;)\s*' + key + r'\s+(?:"([^"]*)"|([^;\s]+))'
    quoted = F.regexp_extract(attributes, pattern, 1)
    bare = F.regexp_extract(attributes, pattern, 2)
    value = F.when(quoted != "", quoted).otherwise(bare)
    return F.when(value != "", value)


def gtf_exons(annotations: DataFrame, feature_type: str = "exon", group_attr: str = "gene_name") -> DataFrame:
    """Features of one type grouped by an attribute, as counters use them.

    One row per distinct ``(gene, contig, start_pos, end_pos, strand)``; exons
    shared by transcripts appear once and a gene name spread over contigs or
    gene ids stays one group.
    """
    return (
        annotations.filter(F.col("feature") == feature_type)
        .select(
            gtf_attribute(F.col("attributes"), group_attr).alias("gene"),
            "contig",
            F.col("start_pos").cast("bigint").alias("start_pos"),
            F.col("end_pos").cast("bigint").alias("end_pos"),
            "strand",
        )
        .filter(F.col("gene").isNotNull())
        .dropDuplicates()
    )


def read_refflat(spark: SparkSession, path: str) -> DataFrame:
    """refFlat text files -> the eleven refFlat columns."""
    names = ["gene_name", "tx_name", "chrom", "strand", "tx_start", "tx_end", "cds_start", "cds_end",
             "exon_count", "exon_starts", "exon_ends"]
    parts = F.split(F.col("value"), "\t", -1)
    df = spark.read.text(path).filter(F.length("value") > 0).select(
        *[parts.getItem(i).alias(n) for i, n in enumerate(names)]
    )
    for c in ["tx_start", "tx_end", "cds_start", "cds_end"]:
        df = df.withColumn(c, F.col(c).cast("bigint"))
    return df.withColumn("exon_count", F.col("exon_count").cast("int"))


def _coords(text, shift: int):
    items = F.filter(F.split(text, ","), lambda s: s != "")
    return F.transform(items, lambda s: s.cast("bigint") + F.lit(shift))


def transcripts(refflat: DataFrame) -> DataFrame:
    """refFlat rows -> transcript models in 1-based closed coordinates.

    Starts gain one (0-based half-open to 1-based closed); ends stay.  A
    transcript is coding when its stored CDS start is below its CDS end.
    """
    return refflat.dropDuplicates().select(
        F.col("gene_name").alias("gene"),
        F.col("tx_name").alias("tx"),
        F.col("chrom").alias("contig"),
        "strand",
        (F.col("tx_start") + 1).alias("tx_start"),
        F.col("tx_end").cast("bigint").alias("tx_end"),
        (F.col("cds_start") + 1).alias("cds_start"),
        F.col("cds_end").cast("bigint").alias("cds_end"),
        (F.col("cds_start") < F.col("cds_end")).alias("coding"),
        _coords(F.col("exon_starts"), 1).alias("exon_starts"),
        _coords(F.col("exon_ends"), 0).alias("exon_ends"),
    )


def transcript_exons(tx: DataFrame) -> DataFrame:
    """One row per exon of each transcript: ``tx, contig, strand, exon_no,
    start, end`` plus the transcript's CDS bounds."""
    return tx.select(
        "gene", "tx", "contig", "strand", "cds_start", "cds_end", "coding",
        F.posexplode(F.arrays_zip(F.col("exon_starts").alias("s"), F.col("exon_ends").alias("e"))),
    ).select(
        "gene", "tx", "contig", "strand", "cds_start", "cds_end", "coding",
        (F.col("pos") + 1).alias("exon_no"),
        F.col("col.s").alias("start"),
        F.col("col.e").alias("end"),
    )
