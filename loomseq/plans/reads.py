"""Table-level jobs over FASTQ records, manifests and accession lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomseq import session
from loomseq.functions.names import chunk_name
from loomseq.functions.reads import base_id, phred, read_id, reverse_complement
from loomseq.operators import inputs
from loomseq.operators import reads as rd
from loomseq.operators import trim
from loomseq.sinks import chunks as chunk_sink
from loomseq.sinks import fastq as fastq_sink
from loomseq.sources import fastq as fq
from loomseq.sources.manifest import manifest_entries, manifest_rejects, parse_manifest, resolve_accessions
from loomseq.tables import table


def _records(spark, data_dir) -> DataFrame:
    return table(spark, data_dir, "fastq_records")


def _distinct_records(spark, data_dir) -> DataFrame:
    """Records with exact repeats removed (copies share file and record number)."""
    return _records(spark, data_dir).dropDuplicates(["file_name", "record_no"])


def fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fragments of the manifest's files, mates zipped by position."""
    return fq.fragments_from_records(_records(spark, data_dir), table(spark, data_dir, "manifest_lines"))


# ----------------------------------------------------------------- inputs

def parse_manifest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest entries: one single-end file or one mate pair per line; lines
    with more names are written as a report."""
    lines = table(spark, data_dir, "manifest_lines")
    manifest_rejects(lines).write.parquet(session.fresh_folder(spark, "manifest-rejects"))
    return parse_manifest(lines)


def verify_run_inputs(spark: SparkSession, data_dir: str, on_bad: str = "report") -> DataFrame:
    """A verdict on every manifest line's files.  ``on_bad="fail"`` stops with an
    error that names the bad lines; ``report`` returns all rows."""
    if on_bad not in ("report", "fail"):
        raise ValueError("on_bad must be 'report' or 'fail'")
    out = session.fresh_folder(spark, "verified")
    inputs.check_run_inputs(table(spark, data_dir, "manifest_lines"), _records(spark, data_dir)).write.parquet(out)
    report = spark.read.parquet(out)
    return inputs.stop_on_bad_inputs(report) if on_bad == "fail" else report


def manifest_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest lines with more than two names."""
    return manifest_rejects(table(spark, data_dir, "manifest_lines"))


def resolve_accession_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive path and status of every non-empty accession line."""
    return resolve_accessions(table(spark, data_dir, "accession_lines"))


def load_fastq_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fragments of the manifest's FASTQ files, mate records zipped by position."""
    return fragments(spark, data_dir)


def chunk_file_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of chunks 0, 1 and 2 of every input file."""
    files = _records(spark, data_dir).select("file_name").distinct()
    ns = files.select("file_name", F.explode(F.array(*[F.lit(i) for i in range(3)])).alias("n"))
    return ns.select("file_name", "n", chunk_name(F.col("file_name"), F.col("n")).alias("chunk_name"))


# ----------------------------------------------------------------- records

def read_id_from_header(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _distinct_records(spark, data_dir)
    return r.select("file_name", "record_no", read_id(F.col("header")).alias("read_id"),
                    base_id(F.col("header")).alias("base_id"))


def phred_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _distinct_records(spark, data_dir).filter(F.col("qual").isNotNull())
    return r.select("file_name", "record_no", phred(F.col("qual")).alias("scores"))


def reverse_complement_adapters(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "adapters").select("name", reverse_complement(F.col("seq")).alias("rc"))


def validate_fastq_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity and first failing rule of every distinct record.

    The invalid records are written to a quarantine table and the rejects per
    file to a report, both under a fresh folder of the shared root.
    """
    checked = rd.validate_records(_distinct_records(spark, data_dir))
    out = session.fresh_folder(spark, "validated")
    checked.write.mode("errorifexists").parquet(f"{out}/checked")
    saved = spark.read.parquet(f"{out}/checked")
    saved.filter(~F.col("valid")).write.mode("errorifexists").parquet(f"{out}/quarantine")
    rd.rejects_per_file(saved).write.mode("errorifexists").parquet(f"{out}/rejects")
    return saved.select("file_name", "record_no", "valid", "reason")


def read_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.read_length_histogram(_distinct_records(spark, data_dir))


def per_position_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.quality_profile(_distinct_records(spark, data_dir))


def gc_content_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.gc_content(_distinct_records(spark, data_dir))


def duplicate_read_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.duplicate_rate(_distinct_records(spark, data_dir))


def approx_distinct_reads_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.approx_distinct(_distinct_records(spark, data_dir))


def approx_overrepresented_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.overrepresented_prefixes(_distinct_records(spark, data_dir))


def _trimmed(spark, data_dir, fn) -> DataFrame:
    r = _distinct_records(spark, data_dir).filter(trim.well_formed())
    out = fn(r.select("file_name", "record_no", "seq", "qual"))
    return out.select("file_name", "record_no", "seq", "qual", F.length("seq").cast("int").alias("len"))


def trim_leading_low_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return _trimmed(spark, data_dir, lambda d: trim.trim_leading(d, 3))


def trim_trailing_low_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return _trimmed(spark, data_dir, lambda d: trim.trim_trailing(d, 3))


def trim_sliding_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return _trimmed(spark, data_dir, lambda d: trim.trim_sliding_window(d, 4, 15))


def trim_fixed_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    return _trimmed(spark, data_dir, lambda d: trim.trim_fixed_prefix(d, 10))


def trim_quality_3p_running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    return _trimmed(spark, data_dir, lambda d: trim.trim_quality_3p(d, 20))


# ----------------------------------------------------------------- pairs

def pair_mates_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return fq.pair_by_position(_distinct_records(spark, data_dir))


def pair_mates_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mate pairs by read id; orphan ids are written as a side table."""
    pairs, orphans = fq.pair_by_id(_records(spark, data_dir))
    out = session.fresh_folder(spark, "pairs-by-id")
    orphans.write.mode("errorifexists").parquet(f"{out}/orphans")
    return pairs


def filter_min_length_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = rd.filter_min_length(fragments(spark, data_dir), 36)
    return kept.select("sample", "ordinal", F.length("r1.seq").cast("int").alias("len1"),
                       F.length("r2.seq").cast("int").alias("len2"))


def split_survivor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every fragment after the 36-base filter; orphans are written
    as a side table."""
    f = fragments(spark, data_dir)
    p1 = rd.mate_passes("r1", 36)
    p2 = F.col("r2").isNotNull() & rd.mate_passes("r2", 36)
    status = rd.survivor_status(f, p1, p2).select("sample", "ordinal", "status")
    out = session.fresh_folder(spark, "survivors")
    status.write.mode("errorifexists").parquet(f"{out}/status")
    saved = spark.read.parquet(f"{out}/status")
    saved.filter(F.col("status").startswith("orphan")).write.mode("errorifexists").parquet(f"{out}/orphans")
    return saved


def trim_survival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.trim_survival(fragments(spark, data_dir), 36)


def export_fastq_mates(spark: SparkSession, data_dir: str) -> DataFrame:
    """FASTQ text of every record; also written as one file per sample and mate."""
    text = fastq_sink.fastq_records_text(fragments(spark, data_dir))
    out = session.fresh_folder(spark, "fastq-export")
    fastq_sink.write_fastq(text, out)
    return text


def write_read_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk the fragments into 256 MiB gzip files; one row per chunk."""
    session.ship_package(spark)
    out = session.fresh_folder(spark, "chunks")
    chunk_sink.refuse_existing(spark, out)
    chunked = chunk_sink.assign_chunks(fragments(spark, data_dir))
    chunk_sink.write_chunks(chunked, out)
    return chunk_sink.chunk_summary(chunked)


def split_fastq_into_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The split job: manifest -> fragments -> gzip chunks and the sorted list
    of chunk names; one row per chunk with its logical name.  Manifest lines
    with more than two names are listed beside the chunks."""
    session.ship_package(spark)
    lines = table(spark, data_dir, "manifest_lines")
    entries = manifest_entries(lines)
    frags = fq.fragments_from_records(_records(spark, data_dir), lines)
    out = session.fresh_folder(spark, "split")
    chunk_sink.refuse_existing(spark, out)
    manifest_rejects(lines).write.parquet(f"{out}/manifest_rejects")
    saved = chunk_sink.assign_chunks(frags)
    chunk_sink.write_chunks(saved, f"{out}/chunks")
    summary = chunk_sink.chunk_summary(saved)
    names = chunk_sink.chunk_names(saved, entries.select("sample", "file1").distinct())
    chunk_sink.write_manifest(names, f"{out}/chunk_manifest")
    return summary.join(names, ["sample", "chunk"]).select("sample", "chunk_name", "fragments")


# Reference SQL (DuckDB, tables as views under their names), written the
# naive way; the tests compare the jobs above with these statements.

READ_LENGTH_HISTOGRAM_SQL = """
SELECT file_name, CAST(length(seq) AS INTEGER) AS len, count(*) AS records
FROM (SELECT DISTINCT * FROM fastq_records)
GROUP BY 1, 2
"""

DUPLICATE_READ_RATE_SQL = """
SELECT file_name, count(*) AS records, count(DISTINCT seq) AS distinct_seqs,
       1 - count(DISTINCT seq) / count(*) AS dup_fraction
FROM (SELECT DISTINCT * FROM fastq_records)
GROUP BY 1
"""

GC_CONTENT_SQL = """
WITH r AS (SELECT DISTINCT * FROM fastq_records),
b AS (
  SELECT file_name,
         length(seq) AS n,
         length(seq) - length(regexp_replace(upper(seq), 'N', '', 'g')) AS nn,
         length(seq) - length(regexp_replace(upper(seq), '[GC]', '', 'g')) AS gc,
         length(seq) - length(regexp_replace(upper(seq), '[ACGT]', '', 'g')) AS acgt
  FROM r)
SELECT file_name, sum(n) AS bases, sum(nn) AS n_bases,
       CASE WHEN sum(acgt) > 0 THEN sum(gc) / sum(acgt) END AS gc
FROM b GROUP BY 1
"""

RESOLVE_ACCESSION_PATHS_SQL = """
WITH t AS (
  SELECT line_no, trim(line, E' \\t\\r\\n') AS accession FROM accession_lines),
d AS (
  SELECT line_no, accession, regexp_replace(accession, '[^0-9]', '', 'g') AS digits
  FROM t WHERE accession <> '')
SELECT line_no, accession,
  CASE WHEN length(digits) > 9 THEN NULL
       WHEN length(digits) >= 7 THEN substr(accession, 1, 6) || '/' || lpad(substr(digits, 7), 3, '0') || '/' || accession
       ELSE substr(accession, 1, 6) || '/' || accession END AS path,
  CASE WHEN length(digits) > 9 THEN 'error' ELSE 'ok' END AS status
FROM d
"""

CHUNK_FILE_NAME_SQL = """
WITH f AS (SELECT DISTINCT file_name, regexp_replace(file_name, '\\.gz$', '') AS rest FROM fastq_records),
n AS (SELECT CAST(unnest([0, 1, 2]) AS INTEGER) AS n)
SELECT file_name, n,
  CASE WHEN strpos(rest, '.') > 0
       THEN regexp_extract(rest, '^(.*)\\.[^.]*$', 1) || '_part' || CAST(n AS VARCHAR) || '.'
            || regexp_extract(rest, '\\.([^.]*)$', 1) || '.gz'
       ELSE rest || '_part' || CAST(n AS VARCHAR) || '.gz' END AS chunk_name
FROM f, n
"""
