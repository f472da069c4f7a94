"""Jobs that go on from alignments and gene counts: isoforms, coverage, single cells.

Each function takes ``(spark, data_dir)`` and reads the folder's tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loomseq import session
from loomseq.operators import cells, coverage, duplicates, qc, splicing, transcripts
from loomseq.plans.quantify import count_reads_per_gene
from loomseq.sinks.text import write_sorted_files
from loomseq.sources.annotation import transcripts as transcript_models
from loomseq.tables import table


def _staged(spark: SparkSession, rows: DataFrame, purpose: str) -> DataFrame:
    """``rows``, written to the shared folder and read again, for results that are used several times."""
    folder = session.fresh_folder(spark, purpose)
    rows.write.parquet(folder)
    return spark.read.parquet(folder)


def _cells(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Gene counts, staged, and all samples."""
    return _staged(spark, count_reads_per_gene(spark, data_dir), "cell-counts"), qc.samples_of(table(spark, data_dir, "alignments"))


def quantify_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fragments and TPM per transcript, shared between isoforms by maximum likelihood."""
    session.ship_package(spark)
    return transcripts.quantify_transcripts(table(spark, data_dir, "alignments"), table(spark, data_dir, "refflat"))


def write_coverage_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read depth along the genome; also written as one bedGraph file per sample."""
    runs = _staged(spark, coverage.depth_runs(coverage.aligned_bases(table(spark, data_dir, "alignments"))), "coverage")
    write_sorted_files(coverage.bedgraph_lines(runs), "sample", ["contig", "start_pos"], session.fresh_folder(spark, "tracks"), ".bedgraph")
    return runs


def gene_body_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean coverage of transcripts from their 5' to their 3' end."""
    return coverage.gene_body_coverage(table(spark, data_dir, "alignments"), table(spark, data_dir, "refflat"))


def sequencing_saturation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genes that would be found at 10 to 100 percent of each sample's depth."""
    return cells.sequencing_saturation(count_reads_per_gene(spark, data_dir), qc.samples_of(table(spark, data_dir, "alignments")))


def filter_cells_and_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of good cells and detected genes; the report on all cells is written beside."""
    counts, samples = _cells(spark, data_dir)
    return cells.keep_cells(counts, _staged(spark, cells.cell_report(counts, samples), "cell-report"))


def project_cells_to_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten main components of the cells' expression profiles."""
    session.ship_package(spark)
    return cells.principal_components(_cells(spark, data_dir)[0])


def mark_duplicate_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fragments that are copies of another; all alignments are written with the duplicates flagged."""
    alignments = table(spark, data_dir, "alignments")
    ends = _staged(spark, duplicates.fragment_ends(alignments), "fragment-ends")
    found = _staged(spark, duplicates.find_duplicates(ends), "duplicates")
    duplicates.flag_duplicates(alignments, found).write.parquet(session.fresh_folder(spark, "flagged-alignments"))
    return found


def exon_inclusion_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each skippable exon is included, from the junction reads of both alignment passes."""
    both = table(spark, data_dir, "alignments").unionByName(table(spark, data_dir, "second_pass_alignments"))
    return splicing.exon_inclusion(both, transcript_models(table(spark, data_dir, "refflat")))
