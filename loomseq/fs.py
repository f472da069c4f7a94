"""Small file-system helpers over the Hadoop FileSystem of the session.

They work for any URI Spark can write to (HDFS, object stores, ``file:``), so
output checks and atomic renames behave the same on a cluster and locally.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, uri: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(conf), path


def exists(spark: SparkSession, uri: str) -> bool:
    fs, path = _fs_and_path(spark, uri)
    return bool(fs.exists(path))


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Rename ``src`` to ``dst``; the target's parent is created first."""
    fs, src_path = _fs_and_path(spark, src)
    _, dst_path = _fs_and_path(spark, dst)
    parent = dst_path.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(src_path, dst_path))


def delete_own(spark: SparkSession, uri: str) -> None:
    """Recursively delete a folder this package created during the same run."""
    fs, path = _fs_and_path(spark, uri)
    if fs.exists(path):
        fs.delete(path, True)


def write_text(spark: SparkSession, uri: str, text: str) -> None:
    """Write a small marker file in one piece (create, then close)."""
    fs, path = _fs_and_path(spark, uri)
    out = fs.create(path, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def write_bytes(spark: SparkSession, uri: str, data: bytes) -> None:
    """Write a small binary file in one piece, replacing an older copy."""
    fs, path = _fs_and_path(spark, uri)
    out = fs.create(path, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def list_names(spark: SparkSession, uri: str) -> list[str]:
    fs, path = _fs_and_path(spark, uri)
    if not fs.exists(path):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(path))


def join_files(spark: SparkSession, folder: str, target: str) -> None:
    """Make one file of the part files in ``folder``, in the order of their numbers.

    The store joins them itself where it can (HDFS); elsewhere their bytes are
    copied one after the other, without holding a part in memory.
    """
    fs, path = _fs_and_path(spark, target)
    jvm = spark.sparkContext._jvm
    names = sorted((n for n in list_names(spark, folder) if n.startswith("part-")), key=lambda n: (int(n.split("-")[1]), n))
    parts = [jvm.org.apache.hadoop.fs.Path(f"{folder}/{n}") for n in names]
    fs.mkdirs(path.getParent())
    if fs.getScheme() == "hdfs" and parts:
        fs.rename(parts[0], path)
        if parts[1:]:
            rest = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Path, len(parts) - 1)
            for i, part in enumerate(parts[1:]):
                rest[i] = part
            fs.concat(path, rest)
        return
    out = fs.create(path, False)
    try:
        for part in parts:
            held = fs.open(part)
            try:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(held, out, 1 << 20, False)
            finally:
                held.close()
    finally:
        out.close()
