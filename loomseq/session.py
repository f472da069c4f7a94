"""Session and shared-folder helpers.

Jobs that write intermediate results (chunk files, resumable analysis state,
streaming checkpoints) place them under the shared folder the cluster names in
``spark.checkpoint.dir``.  That folder is read from the running session; a
private one is created only when the session has none (local runs and tests).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "loomseq", driver_memory: str = "8g") -> SparkSession:
    """A session tuned for the jobs in this package.

    AQE is on so that shuffle partitions are coalesced and skewed join
    partitions are split at run time.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        # Small inputs here often expand (reads into seeds, tiles into k-mers);
        # keep several partitions after a shuffle instead of merging to one.
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64k")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up when missing."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        else:
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="loomseq-ckpt-"))
        current = sc.getCheckpointDir()
    return current


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared root for one run of a job."""
    root = shared_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder, for steps that read it several times."""
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def local_path(uri: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use the path."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers.

    Jobs with Python functions on executors (Pandas UDFs, grouped maps, the
    FASTQ data source) call this; it zips the installed package once per
    application into the shared folder and registers it with ``addPyFile``,
    as ``--py-files`` would.
    """
    import io
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    from loomseq import fs

    target = f"{shared_root(spark).rstrip('/')}/_code/loomseq-{app}.zip"
    fs.write_bytes(spark, target, buf.getvalue())
    sc.addPyFile(target)
    _SHIPPED.add(app)
