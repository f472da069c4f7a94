"""Restoring four-line FASTQ text from fragments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomseq.sinks.text import write_sorted_files

_FIELDS = ("header", "seq", "plus", "qual")


def fastq_text(mate: str) -> F.Column:
    """The four lines of a mate's record joined by newlines; nulls as empty lines."""
    return F.concat_ws("\n", *[F.coalesce(F.col(f"{mate}.{f}"), F.lit("")) for f in _FIELDS])


def fastq_records_text(fragments: DataFrame) -> DataFrame:
    """One row per written record: ``sample, mate, ordinal, text``; mate 2
    only where ``r2`` is not null."""
    m1 = fragments.select("sample", F.lit(1).alias("mate"), "ordinal", fastq_text("r1").alias("text"))
    m2 = fragments.filter(F.col("r2").isNotNull()).select(
        "sample", F.lit(2).alias("mate"), "ordinal", fastq_text("r2").alias("text"))
    return m1.unionByName(m2)


def write_fastq(records_text: DataFrame, path: str, compression: str = "gzip") -> None:
    """One FASTQ file per sample and mate, ``sample=<s>/mate=<m>/part-0.fastq.gz``.

    Records are in ascending ordinal, so the n-th records of both mate files
    belong to one fragment.
    """
    name = F.concat(F.lit("sample="), F.col("sample"), F.lit("/mate="), F.col("mate"), F.lit("/part-0.fastq"))
    lines = records_text.select(name.alias("name"), "ordinal", F.col("text").alias("line"))
    write_sorted_files(lines, "name", ["ordinal"], path, ".gz" if compression == "gzip" else "", compression)
