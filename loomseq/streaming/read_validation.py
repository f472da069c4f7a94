"""FASTQ record validation on a stream.

Records are checked as they arrive; repeated records (same file and record
number) are dropped with streaming de-duplication state, so a copy arriving
in a later batch counts once.  Each micro-batch appends its valid records to
a table and its invalid ones to a quarantine, in folders named by batch id
(a replayed batch overwrites its own folder), so a restart from the
checkpoint adds no duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loomseq import fs
from loomseq.operators.reads import validate_records

RECORD_SCHEMA = "file_name string, record_no bigint, header string, seq string, plus string, qual string"


def start_validation(spark: SparkSession, source: str, checkpoint: str, out: str,
                     files_per_batch: int = 1) -> StreamingQuery:
    stream = spark.readStream.schema(RECORD_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    checked = validate_records(stream.dropDuplicates(["file_name", "record_no"]))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.filter("valid").write.mode("overwrite").parquet(f"{out}/valid/batch_id={batch_id}")
        batch.filter(~F.col("valid")).write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")
        batch.unpersist()

    return checked.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).start()


def read_validation(spark: SparkSession, out: str) -> DataFrame:
    """All records validated so far: ``file_name, record_no, valid, reason``."""
    schema = RECORD_SCHEMA + ", reason string, valid boolean, batch_id long"
    parts = [spark.read.schema(schema).parquet(f"{out}/{sub}") for sub in ("valid", "quarantine")
             if fs.exists(spark, f"{out}/{sub}")]
    if not parts:
        return spark.createDataFrame([], "file_name string, record_no bigint, valid boolean, reason string")
    out_df = parts[0]
    for p in parts[1:]:
        out_df = out_df.unionByName(p)
    return out_df.select("file_name", "record_no", "valid", "reason")
