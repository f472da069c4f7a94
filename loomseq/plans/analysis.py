"""The analysis job: alignments -> per-sample gene counts and QC -> matrices.

Results are one long table ``(sample, kind, name, value)``: ``kind`` is
``count`` (name = gene) or ``qc`` (name = metric), so a gene named like a
metric stays a count.  The long table is written first (cutting the lineage)
and the two CSV matrices are written from it:

* ``samples_expression.csv`` - gene rows sorted, one column per sample;
* ``samples_qc_report.csv`` - metric rows sorted, same layout.

Outputs are never overwritten by default.  ``run_resumable`` processes chunks
in batches, records each finished batch durably, and on restart skips the
recorded chunks, so a stopped run finishes with exactly the output of one
uninterrupted run.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from loomseq import fs, session
from loomseq.functions.names import sample_name
from loomseq.operators import counting, matrix, qc, reports
from loomseq.sources.annotation import gtf_exons, transcripts
from loomseq.tables import table

COUNTERS = ("featurecounts", "htseq")
LONG_COLUMNS = ["sample", "kind", "name", "value"]


@dataclass(frozen=True)
class CounterOptions:
    """What a user may ask of the one-gene counter and the metrics step.

    ``strand`` is ``none``, ``forward`` or ``reverse``; ``multi_overlap`` counts a
    fragment for every gene it hits; genes are the values of ``attribute`` on
    annotation rows of ``feature_type``.
    """
    strand: str = "none"
    min_mapq: int = 0
    multi_overlap: bool = False
    feature_type: str = "exon"
    attribute: str = "gene_name"
    strand_specificity: str = "NONE"

    def statuses(self) -> list[str]:
        """The fragment statuses that these options can give."""
        never = {"unassigned_ambiguity"} if self.multi_overlap else set()
        quality = ["unassigned_mappingquality"] if self.min_mapq > 0 else []
        return [s for s in qc.ASSIGNMENT_STATUSES if s not in never] + quality


def _as_long(df: DataFrame, kind: str, name_col: str, value_col: str) -> DataFrame:
    return df.select("sample", F.lit(kind).alias("kind"), F.col(name_col).alias("name"),
                     F.col(value_col).cast("bigint").alias("value"))


def quantify(alignments: DataFrame, exons: DataFrame, counter: str = "featurecounts",
             tx: DataFrame | None = None, rna_metrics: bool = False,
             options: CounterOptions = CounterOptions(), by_chunk: bool = False,
             ribosomal: DataFrame | None = None) -> DataFrame:
    """Long result rows of one analysis: zero-filled counts plus counter QC,
    and base-region and strand metrics when ``rna_metrics`` is set.

    ``exons`` holds the features that ``options`` names.  ``ribosomal`` intervals
    are reported apart from the other base regions.
    """
    if counter not in COUNTERS:
        raise ValueError(f"unknown counter {counter!r}; expected one of {COUNTERS}")
    unit = F.col("chunk") if by_chunk else sample_name("chunk")
    samples = alignments.select(unit.alias("sample")).distinct()
    genes = exons.select("gene").distinct()
    if counter == "featurecounts":
        assigned = counting.assign_fragments(alignments, exons, by_chunk, options.strand, options.min_mapq, options.multi_overlap)
        counts = counting.count_assigned(assigned)
        metrics = qc.assignment_qc(assigned, options.statuses())
    else:
        frags = counting.overlap_mode_fragments(alignments, exons, by_chunk=by_chunk)
        counts = counting.count_by_overlap_mode(frags).filter(F.col("mode") == "union").drop("mode")
        metrics = qc.overlap_mode_qc(frags)
    filled = matrix.fill_zero_counts(counts, samples, genes)
    out = _as_long(filled, "count", "gene", "count").unionByName(_as_long(metrics, "qc", "metric", "value"))
    if rna_metrics:
        if tx is None:
            raise ValueError("rna_metrics needs transcript models")
        region = qc.base_region_qc(alignments, tx, by_chunk=by_chunk, ribosomal=ribosomal)
        strand = qc.strand_qc(alignments, tx, options.strand_specificity, by_chunk=by_chunk)
        out = out.unionByName(_as_long(region, "qc", "metric", "value")).unionByName(
            _as_long(strand, "qc", "metric", "value"))
    return out


def write_matrices(spark: SparkSession, long: DataFrame, out: str) -> None:
    """Both CSV matrices of a long result table under ``out``."""
    samples = long.select("sample").distinct()
    counts = long.filter(F.col("kind") == "count")
    metrics = long.filter(F.col("kind") == "qc")
    matrix.write_matrix_csv(matrix.matrix_lines(counts, samples), f"{out}/samples_expression.csv")
    matrix.write_matrix_csv(matrix.matrix_lines(metrics, samples), f"{out}/samples_qc_report.csv")


def run_analysis(spark: SparkSession, alignments: DataFrame, exons: DataFrame, out: str,
                 counter: str = "featurecounts", tx: DataFrame | None = None,
                 rna_metrics: bool = False, options: CounterOptions = CounterOptions(),
                 ribosomal: DataFrame | None = None) -> DataFrame:
    """One analysis run into ``out``: the long table and both matrices.

    Refuses to run when ``out`` exists.
    """
    return save_result(spark, quantify(alignments, exons, counter, tx, rna_metrics, options, ribosomal=ribosomal), out)


def save_result(spark: SparkSession, rows: DataFrame, out: str) -> DataFrame:
    """Write long result rows and both of their matrices into the new folder ``out``."""
    if fs.exists(spark, out):
        raise FileExistsError(f"output already exists: {out}")
    rows.write.mode("errorifexists").parquet(f"{out}/long")
    long = spark.read.parquet(f"{out}/long")
    write_matrices(spark, long, out)
    return long


# ----------------------------------------------------------------- resumable runs

#: Batches of a resumable run that are worked on at the same time.
BATCHES_AT_ONCE = 8


def _committed_batches(spark: SparkSession, out: str) -> list[str]:
    root = f"{out}/batches"
    return [n for n in fs.list_names(spark, root)
            if fs.exists(spark, f"{root}/{n}/_COMMITTED")]


def run_resumable(spark: SparkSession, alignments: DataFrame, exons: DataFrame, out: str,
                  counter: str = "featurecounts", resume: bool = False,
                  chunks_per_batch: int = 64, max_batches: int | None = None) -> DataFrame | None:
    """Analysis in chunk batches with durable progress.

    Several batches run at once, as one alone may not keep a cluster busy.
    Each batch computes per-chunk partial results for its chunks and commits
    them by writing the partials and a ``_COMMITTED`` marker into a new batch
    folder; only committed batches count.  ``max_batches`` stops after that
    many batches (returning ``None``); a later call with ``resume=True``
    skips the chunks of committed batches.  When every chunk is done, the
    partials are summed into the final long table and matrices, written to
    a staging folder and renamed into place.  A complete output is never
    replaced: a second run without ``resume`` is refused, and with ``resume``
    returns the existing result unchanged.
    """
    final = f"{out}/result"
    if fs.exists(spark, final):
        if not resume:
            raise FileExistsError(f"output already complete: {out}")
        return spark.read.parquet(f"{final}/long")
    if fs.exists(spark, out) and not resume:
        raise FileExistsError(f"output already exists (use resume=True): {out}")

    committed = _committed_batches(spark, out)
    chunk_list = alignments.select("chunk").distinct()
    if committed:
        done = spark.read.parquet(*[f"{out}/batches/{b}/chunks" for b in committed])
        chunk_list = chunk_list.join(done, "chunk", "left_anti")
    ranked = chunk_list.withColumn(
        "batch", F.floor((F.row_number().over(Window.orderBy("chunk")) - 1) / chunks_per_batch))
    plan_path = f"{out}/plans/{uuid.uuid4().hex[:8]}"
    ranked.write.mode("errorifexists").parquet(plan_path)
    ranked = spark.read.parquet(plan_path)
    last = ranked.agg(F.max("batch")).first()[0]
    n_batches = 0 if last is None else int(last) + 1
    stops = max_batches is not None and max_batches < n_batches
    batches = range(max_batches if stops else n_batches)

    # Sorted into batches once, so that a batch reads its own rows only.
    pending = f"{plan_path}-alignments"
    (alignments.join(F.broadcast(ranked.filter(F.col("batch") < len(batches))), "chunk").repartition("chunk")
     .write.mode("errorifexists").partitionBy("batch").parquet(pending))
    rows = spark.read.schema(StructType([*alignments.schema, StructField("batch", LongType())])).parquet(pending)

    def run_batch(b: int) -> None:
        part = quantify(rows.filter(F.col("batch") == b).drop("batch"), exons, counter, by_chunk=True)
        folder = f"{out}/batches/{b:06d}-{uuid.uuid4().hex[:8]}"
        part.write.mode("errorifexists").parquet(f"{folder}/partials")
        ranked.filter(F.col("batch") == b).select("chunk").write.mode("errorifexists").parquet(f"{folder}/chunks")
        fs.write_text(spark, f"{folder}/_COMMITTED", "ok\n")

    with ThreadPoolExecutor(BATCHES_AT_ONCE) as pool:
        list(pool.map(run_batch, batches))
    if stops:
        return None

    committed = _committed_batches(spark, out)
    partials = spark.read.parquet(*[f"{out}/batches/{b}/partials" for b in committed])
    long = partials.groupBy(sample_name("sample").alias("sample"), "kind", "name").agg(
        F.sum("value").cast("bigint").alias("value"))
    staging = f"{out}/_staging-{uuid.uuid4().hex[:8]}"
    long.write.mode("errorifexists").parquet(f"{staging}/long")
    write_matrices(spark, spark.read.parquet(f"{staging}/long"), staging)
    fs.rename(spark, staging, final)
    return spark.read.parquet(f"{final}/long")


# ----------------------------------------------------------------- upserts

def _versions(spark: SparkSession, root: str) -> list[str]:
    return [n for n in fs.list_names(spark, root) if n.startswith("v") and fs.exists(spark, f"{root}/{n}/_SUCCESS")]


def read_counts_table(spark: SparkSession, root: str) -> DataFrame:
    """The latest committed version of a versioned long counts table."""
    versions = _versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(f"{root}/{versions[-1]}")


def write_counts_version(spark: SparkSession, root: str, rows: DataFrame) -> str:
    """Commit ``rows`` as the next version.  Every attempt writes a folder of its
    own, and only Spark's success marker makes it a version, so what a stopped
    attempt left behind is neither read nor in the way."""
    versions = _versions(spark, root)
    nxt = int(versions[-1][1:9]) + 1 if versions else 1
    path = f"{root}/v{nxt:08d}-{uuid.uuid4().hex[:8]}"
    rows.select(*LONG_COLUMNS).write.mode("errorifexists").parquet(path)
    return path


def merge_samples(spark: SparkSession, root: str, batch: DataFrame) -> DataFrame:
    """Upsert a batch of per-sample rows into a versioned long counts table.

    Rows of the batch's samples replace all old rows of those samples; other
    samples are kept.  Merging the same batch again gives the same table.
    """
    current = read_counts_table(spark, root)
    batch_samples = batch.select("sample").distinct()
    kept = current.join(batch_samples, "sample", "left_anti")
    merged = kept.select(*LONG_COLUMNS).unionByName(batch.select(*LONG_COLUMNS))
    path = write_counts_version(spark, root, merged)
    return spark.read.parquet(path)


# ----------------------------------------------------------------- table-level jobs

def _inputs(spark, data_dir):
    return (table(spark, data_dir, "alignments"), gtf_exons(table(spark, data_dir, "annotations")))


def quantify_alignments_featurecounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts under the one-gene rule with assignment QC, written as matrices."""
    al, ex = _inputs(spark, data_dir)
    return run_analysis(spark, al, ex, session.fresh_folder(spark, "analysis-fc"), "featurecounts")


def quantify_alignments_htseq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union-mode counts with the special counters, written as matrices."""
    al, ex = _inputs(spark, data_dir)
    return run_analysis(spark, al, ex, session.fresh_folder(spark, "analysis-htseq"), "htseq")


def quantify_with_rna_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and assignment QC plus base-region and strand metrics."""
    al, ex = _inputs(spark, data_dir)
    tx = transcripts(table(spark, data_dir, "refflat"))
    return run_analysis(spark, al, ex, session.fresh_folder(spark, "analysis-rna"), "featurecounts", tx, True)


def quantify_with_counter_options(spark: SparkSession, data_dir: str, options: CounterOptions = CounterOptions(
        "reverse", 10, True, "CDS", "gene_id", "SECOND_READ_TRANSCRIPTION_STRAND")) -> DataFrame:
    """Counts, assignment QC and strand metrics with the user's options; by
    default those of a reverse-stranded library counted over coding regions."""
    al = table(spark, data_dir, "alignments")
    features = gtf_exons(table(spark, data_dir, "annotations"), options.feature_type, options.attribute)
    strand = qc.strand_qc(al, transcripts(table(spark, data_dir, "refflat")), options.strand_specificity)
    rows = quantify(al, features, options=options).unionByName(_as_long(strand, "qc", "metric", "value"))
    return save_result(spark, rows, session.fresh_folder(spark, "analysis-options"))


def quantify_with_ribosomal_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and all metrics, with the bases inside ribosomal intervals apart."""
    al, ex = _inputs(spark, data_dir)
    tx = transcripts(table(spark, data_dir, "refflat"))
    ribosomal = table(spark, data_dir, "ribosomal_intervals").select("contig", F.col("start_pos").alias("start"), F.col("end_pos").alias("end"))
    return run_analysis(spark, al, ex, session.fresh_folder(spark, "analysis-ribosomal"), "featurecounts", tx, True, ribosomal=ribosomal)


def build_matrices_from_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long result and both matrices of a finished run, from its chunks'
    reports; chunks that lack one are listed beside them."""
    lines = table(spark, data_dir, "tool_reports").select("file_name", "line_no", "line")
    out = session.fresh_folder(spark, "from-reports")
    long = save_result(spark, reports.combined_reports(lines), out)
    reports.missing_reports(lines).write.parquet(f"{out}/missing_reports")
    return long


def _matrix_file_lines(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    al, ex = _inputs(spark, data_dir)
    long = run_analysis(spark, al, ex, session.fresh_folder(spark, "matrix"), "featurecounts")
    return matrix.matrix_lines(long.filter(F.col("kind") == kind), long.select("sample").distinct())


def write_expression_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of ``samples_expression.csv`` (written to the job's output)."""
    return _matrix_file_lines(spark, data_dir, "count")


def write_qc_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of ``samples_qc_report.csv`` (written to the job's output)."""
    return _matrix_file_lines(spark, data_dir, "qc")
