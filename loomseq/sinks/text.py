"""Sorted text files, written in parallel.

Lines are dealt out by ranges of their order and written as ordered parts, so a
large file is sorted by many tasks.  The parts are then joined as they are, which
also holds for gzip.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomseq import fs


def _order_key(lines: DataFrame, column: str) -> Column:
    """Strings sort by their bytes, whatever the session's collation."""
    return F.col(column).cast("binary") if lines.schema[column].dataType.typeName() == "string" else F.col(column)


def write_sorted_file(lines: DataFrame, order: list[str], path: str, compression: str = "none") -> None:
    """Write the ``line`` column as the one file ``path``, sorted by ``order``."""
    spark = lines.sparkSession
    if fs.exists(spark, path):
        raise FileExistsError(f"output already exists: {path}")
    keys = [_order_key(lines, c) for c in order]
    parts = f"{path}-parts"
    (lines.repartitionByRange(*keys).sortWithinPartitions(*keys).select("line")
     .write.option("compression", compression).text(parts))
    fs.join_files(spark, parts, path)
    fs.delete_own(spark, parts)


def write_sorted_files(lines: DataFrame, name: str, order: list[str], path: str, suffix: str = "", compression: str = "none") -> None:
    """Write one file ``<name><suffix>`` under ``path`` for each value of ``name``,
    its lines sorted by ``order``.  A name may hold folders; ``path`` must not exist."""
    spark = lines.sparkSession
    if fs.exists(spark, path):
        raise FileExistsError(f"output already exists: {path}")
    keys = [_order_key(lines, c) for c in (name, *order)]
    parts = f"{path}/_parts"
    (lines.repartitionByRange(*keys).sortWithinPartitions(*keys).select(F.col(name).alias("file"), "line")
     .write.partitionBy("file").option("compression", compression).text(parts))
    for folder in fs.list_names(spark, parts):
        if folder.startswith("file="):
            fs.join_files(spark, f"{parts}/{folder}", f"{path}/{unquote(folder.removeprefix('file='))}{suffix}")
    fs.delete_own(spark, parts)
