"""Manifests and accession lists: the inputs that start the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A text file as ``(line_no, line)``; line numbers follow file order.

    Manifests and accession lists are short, so the file is read by one task
    with ``wholetext`` and split in place.
    """
    whole = spark.read.text(path, wholetext=True)
    return whole.select(F.posexplode(F.split(F.col("value"), "\n")).alias("line_no", "line")).select(
        F.col("line_no").cast("bigint"), "line"
    )


def split_manifest(lines: DataFrame) -> DataFrame:
    """Manifest lines -> ``line_no, names`` after trimming and splitting on
    white space; empty lines are dropped."""
    trimmed = F.regexp_replace(F.col("line"), r"^[\s]+|[\s]+$", "")
    return lines.select("line_no", trimmed.alias("t")).filter(F.col("t") != "").select(
        "line_no", F.split(F.col("t"), r"\s+").alias("names")
    )


def parse_manifest(lines: DataFrame) -> DataFrame:
    """One row per manifest line holding one or two file names.

    ``line_no, file1, file2`` (file2 null for single-end).  Lines with more
    than two names are left out; ``manifest_rejects`` lists them.
    """
    s = split_manifest(lines)
    return s.filter(F.size("names") <= 2).select(
        "line_no", F.col("names").getItem(0).alias("file1"),
        F.when(F.size("names") == 2, F.col("names").getItem(1)).alias("file2"),
    )


def manifest_rejects(lines: DataFrame) -> DataFrame:
    """Manifest lines with more than two names, with the reason."""
    s = split_manifest(lines)
    return s.filter(F.size("names") > 2).select("line_no", F.lit("more than two names").alias("reason"))


def manifest_entries(lines: DataFrame) -> DataFrame:
    """Distinct ``(file1, file2)`` entries with the sample of each: file 1's
    base name cut at its first ``.`` (a mate suffix stays)."""
    m = parse_manifest(lines).select("file1", "file2").distinct()
    base = F.substring_index(F.col("file1"), "/", -1)
    return m.withColumn("sample", F.substring_index(base, ".", 1))


def resolve_accessions(lines: DataFrame) -> DataFrame:
    """Archive directory path of each accession.

    The path is the first six characters, then for ids with 7 to 9 digits a
    directory of the digits after the sixth, left-padded with zeros to three,
    then the accession.  More than nine digits is an error (null path).
    """
    acc = F.regexp_replace(F.col("line"), r"^\s+|\s+$", "")
    d = lines.select("line_no", acc.alias("accession")).filter(F.col("accession") != "")
    digits = F.regexp_replace(F.col("accession"), r"[^0-9]", "")
    nd = F.length(digits)
    head = F.substring(F.col("accession"), 1, 6)
    sub = F.lpad(F.substring(digits, 7, 3), 3, "0")
    path = (
        F.when(nd > 9, F.lit(None).cast("string"))
        .when(nd >= 7, F.concat_ws("/", head, sub, F.col("accession")))
        .otherwise(F.concat_ws("/", head, F.col("accession")))
    )
    return d.select("line_no", "accession", path.alias("path"),
                    F.when(nd > 9, "error").otherwise("ok").alias("status"))
