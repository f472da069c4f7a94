"""From raw documents to token ids: filter, de-duplicate, clean, mix and encode a corpus.

``STAGES`` lists the steps in order.  Each takes (spark, docs, data_dir) and
returns a DataFrame; all but the last return the columns of the documents
table.  ``run`` writes every stage's result to the shared folder and reads it
again, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomseq.llm import minhash, mixing, quality, secret_scan, sentencepiece_codec
from loomseq.llm.queries import default_model, prepare
from loomseq.operators.common import broadcast_if_small
from loomseq.session import fresh_folder, shared_root
from loomseq.tables import table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose quality score is under 0.3."""
    prepare(spark)
    model = quality.fit_quality(docs, table(spark, data_dir, "labels"))
    return docs.filter(quality.quality_score(docs, model) >= 0.3)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest id."""
    prepare(spark)
    copies = minhash.near_duplicates(docs).filter("id != component_id").select(F.col("id").alias("_copy")).distinct().checkpoint()
    return docs.join(broadcast_if_small(copies), F.col("doc_id") == F.col("_copy"), "left_anti")


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in texts by a mark; other texts stay as they are."""
    held = docs.select(F.struct(*docs.columns).alias("doc"), F.col("text"))
    text = secret_scan.redact(F.col("text"), F.col("spans"))
    found = secret_scan.find_secrets(held).withColumn("text", text)
    changed = {"text": F.col("text"),
               "n_chars": F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("doc.n_chars")).cast("long")}
    return found.select(*[changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw sources to their target weights: a document comes up to three times, or not at all."""
    shared_root(spark)
    sizes = docs.select(F.col("doc_id").alias("id"), "source", mixing.word_count(F.col("text")).alias("size")).checkpoint()
    held = docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", "source")
    mixed = mixing.apply_mix(held, mixing.plan_mix(sizes))
    return mixed.select("doc", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("doc.*")


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, with an end id, and whether they decode to it."""
    prepare(spark)
    encode, decode = sentencepiece_codec.codec_functions(spark, default_model())
    ids = docs.select("doc_id", "lang", "source", "text", encode("text").alias("ids"))
    return ids.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"),
                      (decode("ids") == F.coalesce("text", F.lit(""))).alias("restores_text"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("secret scan", remove_secrets),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    folder = fresh_folder(spark, "corpus")
    docs = table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
