"""Checks of a run's inputs before any costly job starts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomseq.functions.reads import base_id
from loomseq.operators.common import broadcast_if_small
from loomseq.operators.reads import validate_records
from loomseq.sources.manifest import split_manifest


def compare_files(records: DataFrame, pairs: DataFrame) -> DataFrame:
    """Every distinct ``(file1, file2)`` with the records of both files and how they differ.

    One shuffle on the pair and the record number removes repeated records and
    brings mates together; what follows are sums.
    """
    role = lambda mate: F.struct("file1", "file2", F.lit(mate).alias("mate"))
    roles = pairs.select("file1", "file2").distinct().select(F.explode(F.array(
        F.struct(F.col("file1").alias("file_name"), role(1).alias("role")), F.struct(F.col("file2").alias("file_name"), role(2).alias("role")))).alias("x"))
    roles = broadcast_if_small(roles.select("x.file_name", "x.role.*").filter("file_name is not null"))
    checked = validate_records(records).select("file_name", "record_no", base_id("header").alias("read_id"), "valid")
    of = lambda mate, value: F.first(F.when(F.col("mate") == mate, value), ignorenulls=True)
    both = checked.join(roles, "file_name").groupBy("file1", "file2", "record_no").agg(
        *[of(m, F.coalesce("read_id", F.lit(""))).alias(f"id{m}") for m in (1, 2)], *[of(m, F.col("valid")).alias(f"valid{m}") for m in (1, 2)])
    held = lambda m: F.col(f"valid{m}").isNotNull()
    paired = F.col("file2").isNotNull()
    return both.groupBy("file1", "file2").agg(
        F.count_if(held(1)).alias("records1"), F.count_if(held(2)).alias("records2"),
        F.count_if(paired & (held(1) != held(2))).alias("unpaired"), F.count_if(held(1) & held(2) & (F.col("id1") != F.col("id2"))).alias("id_mismatches"),
        (F.count_if(~F.col("valid1")) + F.count_if(~F.col("valid2") & (F.col("file1") != F.col("file2")))).alias("bad_records"))


def check_run_inputs(manifest_lines: DataFrame, records: DataFrame) -> DataFrame:
    """One row per manifest line with a verdict on its files.

    ``line_no, file1, file2, records1, records2, unpaired, id_mismatches,
    bad_records, verdict``.  The verdict names the first fault found:
    ``too_many_names``, ``missing_file``, ``unpaired``, ``id_mismatch``,
    ``bad_records``; or it is ``ok``.
    """
    lines = split_manifest(manifest_lines).select("line_no", F.get("names", F.lit(0)).alias("file1"), F.get("names", F.lit(1)).alias("file2"),
                                                  (F.size("names") > 2).alias("many"))
    found = compare_files(records, lines.filter("not many")).withColumnsRenamed({"file1": "_file1", "file2": "_file2"})
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    two = F.col("file2").isNotNull()
    rows = lines.join(found, ~F.col("many") & (F.col("file1") == F.col("_file1")) & F.col("file2").eqNullSafe(F.col("_file2")), "left").select(
        "line_no", "file1", "file2", "many", zero("records1").alias("records1"), F.when(two, zero("records2")).alias("records2"),
        *[zero(c).alias(c) for c in ("unpaired", "id_mismatches", "bad_records")])
    verdict = (F.when(F.col("many"), "too_many_names").when((F.col("records1") == 0) | (two & (F.col("records2") == 0)), "missing_file")
               .when(F.col("unpaired") > 0, "unpaired").when(F.col("id_mismatches") > 0, "id_mismatch").when(F.col("bad_records") > 0, "bad_records").otherwise("ok"))
    shown = [F.when(~F.col("many"), F.col(c)).alias(c) for c in ("file1", "file2", "records1", "records2", "unpaired", "id_mismatches", "bad_records")]
    return rows.select("line_no", *shown, verdict.alias("verdict"))


def stop_on_bad_inputs(report: DataFrame) -> DataFrame:
    """``report`` as it is, if all its lines are ok; else an error that names the others."""
    bad = [f"{r['line_no']} ({r['verdict']})" for r in report.filter("verdict != 'ok'").orderBy("line_no").select("line_no", "verdict").toLocalIterator()]
    if bad:
        raise ValueError(f"bad manifest lines: {', '.join(bad)}")
    return report
