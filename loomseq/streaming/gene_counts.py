"""Gene counts maintained while alignment files arrive as a stream.

A fragment's rows may arrive in different micro-batches, and exact repeats in
any batch.  A streaming aggregation keyed by ``(sample, qname)`` therefore keeps
each fragment's evidence in Spark's state store: its largest NH and the distinct
genes that its mates hit, which repeats don't change.  Each micro-batch gives the
fragments it touched with their gene under the one-gene rule.  ``foreachBatch``
writes them into a folder named by the batch id, overwriting a replayed batch, so a
restart from the checkpoint never counts twice.  A fragment counts for the gene of
the last batch that touched it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loomseq.functions.names import sample_name
from loomseq.functions.sam import aligned_blocks, flag_set, nh_tag
from loomseq.operators.counting import PRIMARY_EXCLUDE, gene_regions
from loomseq.operators.intervals import overlap_join

ALIGNMENT_SCHEMA = ("chunk string, qname string, flag int, rname string, pos bigint, mapq int, cigar string, "
                    "rnext string, pnext bigint, tlen bigint, tags string")
ASSIGNED_SCHEMA = "sample string, qname string, gene string"


def assigned_genes(rows: DataFrame, exons: DataFrame) -> DataFrame:
    """``sample, qname, gene`` of every fragment with a mapped primary row; the gene is
    null unless exactly one counts.  One aggregation, so that it also runs on a stream."""
    f = F.col("flag")
    mapped = (f.bitwiseAND(PRIMARY_EXCLUDE) == 0) & ~flag_set(f, 4) & (F.col("cigar") != "*") & (F.col("rname") != "*")
    blocks = rows.filter(mapped).select(
        sample_name("chunk").alias("sample"), "qname", nh_tag(F.col("tags")).alias("nh"),
        F.when(flag_set(f, 128), 2).otherwise(1).alias("mate"), F.col("rname").alias("contig"),
        F.explode_outer(aligned_blocks(F.col("pos"), F.col("cigar"), True)).alias("b"),
    ).select("sample", "qname", "nh", "mate", "contig", F.col("b.start").alias("b_start"), F.col("b.end").alias("b_end"))
    hits = overlap_join(blocks, gene_regions(exons), ["contig"], ("b_start", "b_end"), ("g_start", "g_end"), how="left")
    fragments = hits.groupBy("sample", "qname").agg(
        F.max("nh").alias("nh"), F.collect_set(F.when(F.col("gene").isNotNull(), F.struct("gene", "mate"))).alias("hits"))
    genes = F.array_distinct(F.transform("hits", lambda h: h["gene"]))
    both = F.transform(F.filter("hits", lambda h: (h["mate"] == 1) & F.exists("hits", lambda o: (o["mate"] == 2) & (o["gene"] == h["gene"]))),
                       lambda h: h["gene"])
    gene = F.when(F.col("nh") > 1, None).when(F.size(genes) == 1, F.get(genes, F.lit(0))).when(F.size(both) == 1, F.get(both, F.lit(0)))
    return fragments.select("sample", "qname", gene.alias("gene"))


def start_gene_counts(spark: SparkSession, source: str, exons: DataFrame, checkpoint: str, out: str,
                      files_per_batch: int = 1) -> StreamingQuery:
    """Start the counting stream over Parquet alignment files in ``source``."""
    stream = spark.readStream.schema(ALIGNMENT_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/assigned/batch_id={batch_id}")

    return (assigned_genes(stream, exons).writeStream.outputMode("update").foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint).start())


def read_gene_counts(spark: SparkSession, out: str) -> DataFrame:
    """Current counts: each fragment's gene as of its last batch, count > 0."""
    d = spark.read.schema(ASSIGNED_SCHEMA + ", batch_id long").parquet(f"{out}/assigned")
    last = d.groupBy("sample", "qname").agg(F.max(F.struct("batch_id", "gene"))["gene"].alias("gene"))
    return last.filter(F.col("gene").isNotNull()).groupBy("sample", "gene").agg(F.count(F.lit(1)).alias("count"))
