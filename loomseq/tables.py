"""Loading the input tables of a data set folder.

A data set folder holds one Parquet table per input: ``fastq_records``,
``alignments``, ``annotations``, ``refflat``, ``genome_tiles``, ``adapters``,
``tool_reports``, ``accession_lines`` and ``manifest_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "fastq_records",
    "alignments",
    "annotations",
    "refflat",
    "genome_tiles",
    "adapters",
    "tool_reports",
    "accession_lines",
    "manifest_lines",
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of the folder ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
