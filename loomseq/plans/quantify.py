"""Table-level quantification jobs over a data set folder.

Each function takes ``(spark, data_dir)``, reads the folder's tables and
returns the result as a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomseq import session
from loomseq.functions.names import sample_name
from loomseq.functions.sam import FLAG_BITS, aligned_blocks, cigar_introns, flag_set, nh_tag
from loomseq.operators import counting, matrix, qc
from loomseq.operators.intervals import merge_intervals, overlap_join
from loomseq.sinks.chunks import write_manifest
from loomseq.sources.annotation import gtf_exons, transcripts
from loomseq.sources.sam import parse_alignments, with_sample
from loomseq.tables import table


def _alignments(spark, data_dir):
    return table(spark, data_dir, "alignments")


def _exons(spark, data_dir):
    return gtf_exons(table(spark, data_dir, "annotations"))


def _transcripts(spark, data_dir):
    return transcripts(table(spark, data_dir, "refflat"))


def _samples(spark, data_dir):
    return qc.samples_of(_alignments(spark, data_dir))


# ----------------------------------------------------------------- parsing

def parse_gtf_exons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exons of the annotation grouped by gene name."""
    return _exons(spark, data_dir).select("gene", "contig", "start_pos", "end_pos", "strand")


def parse_refflat(spark: SparkSession, data_dir: str) -> DataFrame:
    """refFlat transcript models in 1-based closed coordinates."""
    return _transcripts(spark, data_dir)


def parse_sam_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed alignments with sample, NH, read length and reference end."""
    return parse_alignments(_alignments(spark, data_dir))


def cigar_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligned reference blocks and introns of each distinct mapped row."""
    d = _alignments(spark, data_dir).filter(F.col("cigar") != "*").dropDuplicates()
    return d.select(
        "chunk", "qname", "flag", "pos", "cigar",
        aligned_blocks(F.col("pos"), F.col("cigar"), with_deletions=True).alias("blocks"),
        cigar_introns(F.col("pos"), F.col("cigar")).alias("introns"),
    )


def decode_sam_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct flag value with its named bits and row count."""
    per_flag = _alignments(spark, data_dir).groupBy("flag").agg(F.count(F.lit(1)).alias("rows"))
    return per_flag.select("flag", *[flag_set(F.col("flag"), bit).alias(name) for name, bit in FLAG_BITS.items()],
                           "rows")


def sample_name_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample name of every distinct chunk and report path."""
    paths = _alignments(spark, data_dir).select(F.col("chunk").alias("path")).unionByName(
        table(spark, data_dir, "tool_reports").select(F.col("file_name").alias("path"))
    ).distinct()
    return paths.select("path", sample_name("path").alias("sample"))


def chunk_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct chunk names with their rank in ascending binary order; also
    written as a list, one name per line, for the next stage.

    The list is as long as the number of chunks, so it is ranked in one
    window; it is the small input list of the next stage.
    """
    from pyspark.sql import Window

    names = _alignments(spark, data_dir).select(F.col("chunk").alias("chunk_name")).distinct()
    write_manifest(names, session.fresh_folder(spark, "manifest"))
    return names.withColumn("rank", F.row_number().over(Window.orderBy(F.col("chunk_name").cast("binary")))
                            .cast("bigint"))


def gene_exon_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gene: distinct exons, contigs and the length of their union."""
    ex = _exons(spark, data_dir)
    stats = ex.groupBy("gene").agg(
        F.count(F.lit(1)).alias("exons"),
        F.countDistinct("contig").cast("int").alias("contigs"),
    )
    merged = merge_intervals(ex.select("gene", "contig", F.col("start_pos").alias("start"),
                                       F.col("end_pos").alias("end")), ["gene", "contig"])
    length = merged.groupBy("gene").agg(F.sum(F.col("end") - F.col("start") + 1).alias("length"))
    return stats.join(length, "gene").select("gene", "exons", "contigs", F.col("length").cast("bigint"))


# ----------------------------------------------------------------- interval join

def overlap_blocks_with_exons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (alignment row, block, exon) pair sharing at least one base."""
    d = with_sample(_alignments(spark, data_dir)).filter(F.col("cigar") != "*")
    blocks = d.select(
        "sample", "qname", "flag", "pos", "cigar", F.col("rname").alias("contig"),
        F.explode(aligned_blocks(F.col("pos"), F.col("cigar"), with_deletions=True)).alias("b"),
    ).select("sample", "qname", "flag", "pos", "cigar", "contig",
             F.col("b.start").alias("block_start"), F.col("b.end").alias("block_end"))
    ex = _exons(spark, data_dir).select("gene", "contig", F.col("start_pos").alias("exon_start"),
                                        F.col("end_pos").alias("exon_end"))
    j = overlap_join(blocks, ex, ["contig"], ("block_start", "block_end"), ("exon_start", "exon_end"))
    return j.select("sample", "qname", "flag", "pos", "cigar", "block_start", "block_end", "gene",
                    "exon_start", "exon_end", F.col("overlap").cast("bigint"))


# ----------------------------------------------------------------- counting

def count_reads_per_gene(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fragments per (sample, gene) under the one-gene rule."""
    return counting.count_reads_per_gene(_alignments(spark, data_dir), _exons(spark, data_dir))


def count_reads_per_gene_stranded(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-gene counts for forward- and reverse-stranded libraries:
    ``strandedness, sample, gene, count``."""
    al, ex = _alignments(spark, data_dir), _exons(spark, data_dir)
    parts = [counting.count_assigned(counting.assign_fragments(al, ex, strand=s)).select(
        F.lit(s).alias("strandedness"), "sample", "gene", "count") for s in ("forward", "reverse")]
    return parts[0].unionByName(parts[1])


def assignment_qc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fragment statuses per sample."""
    return qc.assignment_qc(counting.assign_fragments(_alignments(spark, data_dir), _exons(spark, data_dir)))


def count_reads_by_overlap_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the three overlap modes, forward strand, min MAPQ 10."""
    frags = counting.overlap_mode_fragments(_alignments(spark, data_dir), _exons(spark, data_dir))
    return counting.count_by_overlap_mode(frags)


def overlap_mode_qc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Special counters of the union overlap mode per sample."""
    frags = counting.overlap_mode_fragments(_alignments(spark, data_dir), _exons(spark, data_dir))
    return qc.overlap_mode_qc(frags)


def count_multimappers_fractional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts with multi-mapping fragments weighted 1/NH per locus."""
    return counting.count_fractional(_alignments(spark, data_dir), _exons(spark, data_dir))


def fill_zero_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every annotated gene in every sample, 0 where uncounted."""
    counts = count_reads_per_gene(spark, data_dir)
    genes = _exons(spark, data_dir).select("gene").distinct()
    return matrix.fill_zero_counts(counts, _samples(spark, data_dir), genes)


def collect_counts_by_gene(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gene, the map of its per-sample counts."""
    return matrix.collect_by_gene(fill_zero_counts(spark, data_dir))


def expression_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per counted gene, the values aligned with the sorted sample list."""
    return matrix.expression_arrays(count_reads_per_gene(spark, data_dir), _samples(spark, data_dir))


def normalize_cpm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per million of each sample's total."""
    return matrix.normalize_cpm(fill_zero_counts(spark, data_dir))


def library_size_per_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sample: fragments, assigned fragments and the assigned fraction."""
    al = _alignments(spark, data_dir)
    frags = al.select(sample_name("chunk").alias("sample"), "qname").distinct().groupBy("sample").agg(
        F.count(F.lit(1)).alias("fragments"))
    assigned = count_reads_per_gene(spark, data_dir).groupBy("sample").agg(F.sum("count").alias("assigned"))
    j = frags.join(assigned, "sample", "left").withColumn("assigned", F.coalesce(F.col("assigned"), F.lit(0)))
    return j.select("sample", "fragments", F.col("assigned").cast("bigint"),
                    (F.col("assigned") / F.col("fragments")).alias("assigned_fraction"))


def genes_detected_per_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sample, genes with at least 1 and at least 10 fragments."""
    counts = count_reads_per_gene(spark, data_dir)
    per = counts.groupBy("sample").agg(
        F.count_if(F.col("count") >= 1).alias("genes_1"), F.count_if(F.col("count") >= 10).alias("genes_10"))
    return _samples(spark, data_dir).join(per, "sample", "left").select(
        "sample", F.coalesce("genes_1", F.lit(0)).alias("genes_1"), F.coalesce("genes_10", F.lit(0)).alias("genes_10"))


def top_expressed_genes_per_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten genes with most fragments in each sample."""
    return matrix.top_per_sample(count_reads_per_gene(spark, data_dir), k=10)


def sum_chunk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-chunk partial counts summed per (sample, gene), with the number of
    chunks contributing."""
    partials = counting.count_reads_per_gene(_alignments(spark, data_dir), _exons(spark, data_dir), by_chunk=True)
    return counting.sum_partials(partials)


def insert_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert sizes of properly paired, uniquely mapped first mates per sample."""
    d = with_sample(_alignments(spark, data_dir))
    f = F.col("flag")
    keep = (f.bitwiseAND(1 | 2 | 64) == (1 | 2 | 64)) & (f.bitwiseAND(4 | 256 | 2048) == 0) & \
        (nh_tag(F.col("tags")) == 1) & (F.col("tlen") != 0)
    return d.filter(keep).groupBy("sample", F.abs("tlen").alias("insert")).agg(
        F.count(F.lit(1)).alias("fragments"))


# ----------------------------------------------------------------- QC

def mapping_qc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligner mapping metrics per sample."""
    return qc.mapping_qc(_alignments(spark, data_dir))


def pairing_qc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligner pairing metrics per sample."""
    return qc.pairing_qc(_alignments(spark, data_dir))


def base_region_qc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligned bases per sample by transcript region."""
    return qc.base_region_qc(_alignments(spark, data_dir), _transcripts(spark, data_dir))


def strand_qc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strand metrics per sample for each library strand specificity."""
    al = _alignments(spark, data_dir)
    tx = _transcripts(spark, data_dir)
    parts = [qc.strand_qc(al, tx, s).select(F.lit(s).alias("specificity"), "sample", "metric", "value")
             for s in qc.SPECIFICITIES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def splice_junction_qc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Splice counts per sample by motif and annotation."""
    return qc.splice_qc(_alignments(spark, data_dir), table(spark, data_dir, "genome_tiles"),
                        _transcripts(spark, data_dir))


def splice_junction_novel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Introns that no transcript has, with their support in both alignment passes."""
    both = _alignments(spark, data_dir).unionByName(table(spark, data_dir, "second_pass_alignments"))
    return qc.novel_junctions(both, table(spark, data_dir, "genome_tiles"), _transcripts(spark, data_dir))


def splice_junction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observed intron per sample with motif, annotation and read counts."""
    return qc.splice_junction_table(_alignments(spark, data_dir), table(spark, data_dir, "genome_tiles"),
                                    _transcripts(spark, data_dir))


def sample_qc_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per sample with input reads and mapping and assignment rates."""
    m = mapping_qc(spark, data_dir).groupBy("sample").pivot("metric", list(qc.MAPPING_METRICS)).agg(F.first("value"))
    a = assignment_qc(spark, data_dir).filter(F.col("metric") == "QC_featureCount_assigned").select(
        "sample", F.col("value").alias("assigned"))
    j = m.join(a, "sample", "left")
    reads = F.col("QC_STAR_Number_of_input_reads")

    def rate(c):
        return F.when(reads > 0, F.coalesce(c, F.lit(0)) / reads)

    return j.select(
        "sample", reads.alias("input_reads"),
        rate(F.col("QC_STAR_Uniquely_mapped_reads_number")).alias("unique_rate"),
        rate(F.col("QC_STAR_Number_of_reads_mapped_to_multiple_loci")).alias("multi_rate"),
        rate(F.col("assigned")).alias("assigned_rate"),
    )


def combine_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts with assignment, mapping and base-region metrics in one table."""
    counts = count_reads_per_gene(spark, data_dir).select(
        "sample", F.lit("count").alias("kind"), F.col("gene").alias("name"), F.col("count").alias("value"))
    metrics = [assignment_qc(spark, data_dir), mapping_qc(spark, data_dir), base_region_qc(spark, data_dir)]
    out = counts
    for m in metrics:
        out = out.unionByName(m.select("sample", F.lit("qc").alias("kind"), F.col("metric").alias("name"), "value"))
    return out


# Reference SQL (DuckDB, tables as views under their names), written the
# naive way; the tests compare the jobs above with these statements.

DECODE_SAM_FLAGS_SQL = """
SELECT flag,
  (flag & 1) <> 0 AS paired, (flag & 2) <> 0 AS proper_pair, (flag & 4) <> 0 AS unmapped,
  (flag & 8) <> 0 AS mate_unmapped, (flag & 16) <> 0 AS reverse, (flag & 32) <> 0 AS mate_reverse,
  (flag & 64) <> 0 AS first, (flag & 128) <> 0 AS second, (flag & 256) <> 0 AS secondary,
  (flag & 512) <> 0 AS qc_fail, (flag & 1024) <> 0 AS duplicate, (flag & 2048) <> 0 AS supplementary,
  count(*) AS rows
FROM alignments GROUP BY flag
"""

INSERT_SIZE_HISTOGRAM_SQL = """
WITH d AS (SELECT DISTINCT * FROM alignments),
s AS (
  SELECT regexp_replace(split_part(split_part(chunk, '/', -1), '.', 1), '^(.*)_part.*$', '\\1') AS sample,
         flag, tlen,
         coalesce(CAST(nullif(regexp_extract(tags, '(^|\\t)NH:i:([0-9]+)', 2), '') AS INTEGER), 1) AS nh
  FROM d)
SELECT sample, abs(tlen) AS insert, count(*) AS fragments
FROM s
WHERE (flag & 67) = 67 AND (flag & 2308) = 0 AND nh = 1 AND tlen <> 0
GROUP BY 1, 2
"""

CHUNK_MANIFEST_SQL = """
SELECT chunk_name, row_number() OVER (ORDER BY chunk_name) AS rank
FROM (SELECT DISTINCT chunk AS chunk_name FROM alignments)
"""

SAMPLE_NAME_FROM_PATH_SQL = """
WITH p AS (SELECT DISTINCT chunk AS path FROM alignments UNION SELECT DISTINCT file_name FROM tool_reports),
b AS (SELECT path, split_part(split_part(path, '/', -1), '.', 1) AS stem FROM p)
SELECT path, CASE WHEN strpos(stem, '_part') > 0 THEN regexp_extract(stem, '^(.*)_part', 1) ELSE stem END AS sample
FROM b
"""
