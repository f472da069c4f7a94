"""The operators applied to the tables of a data set folder.

Every function takes the session and the folder, reads whole tables and
returns one row per document, page or found neighbour.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomseq.llm import (lexical_search, license_scan, minhash, mixing, quality, secret_scan, sentencepiece_codec, sharding,
                         token_alignment, url_filter, vector_tree, warc)
from loomseq.session import fresh_folder, shared_root, ship_package
from loomseq.tables import table

#: Host, start of the path, verdict.
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]


def prepare(spark: SparkSession) -> None:
    """Set up the shared folder, the code on executors, and Arrow batches small enough for long texts."""
    shared_root(spark)
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def default_model() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of secrets in every document, with the number of each known format."""
    found = secret_scan.find_secrets(table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    count = lambda k: F.size(F.filter("base_spans", lambda s: s["kind"] == k)).cast("long")
    counts = [count(k).alias(f"n_{kind}") for k, kind in enumerate(secret_scan.KINDS[:3])]
    return found.select("doc_id", *counts, F.sha2(secret_scan.spans_text(F.col("base_spans")), 256).alias("base_sha256"),
                        secret_scan.spans_text(F.col("spans")).alias("spans"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    shared_root(spark)
    docs = table(spark, data_dir, "documents")
    sizes = docs.select(F.col("doc_id").alias("id"), "source", mixing.word_count(F.col("text")).alias("size")).checkpoint()
    mixed = mixing.apply_mix(sizes, mixing.plan_mix(sizes), id_column="id")
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).cast("long").alias("taken"))


def sharded_documents(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """The shard of every document, and its place there; equal texts share a key."""
    shared_root(spark)
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("key")).checkpoint()
    placed = sharding.assign_shards(rows, F.col("key"), [F.col("doc_id"), F.col("key")], shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    prepare(spark)
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(table(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url")


def encoded_documents(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    prepare(spark)
    encode, decode = sentencepiece_codec.codec_functions(spark, model_path or default_model())
    ids = table(spark, data_dir, "documents").select("doc_id", encode("text").alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2(decode("ids"), 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and whether it stays."""
    prepare(spark)
    found = minhash.near_duplicates(table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back."""
    prepare(spark)
    folder = fresh_folder(spark, "warc")
    warc.write_warc(table(spark, data_dir, "pages"), folder)
    return warc.read_records(spark, folder).withColumnRenamed("id", "page_id")


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned without the held-out fifth of the ids."""
    prepare(spark)
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality.fit_quality(docs, table(spark, data_dir, "labels").filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(docs, model).alias("score")).withColumn(
        "predicted", F.when(F.col("score") >= 0.3, 1).otherwise(0))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    prepare(spark)
    found = vector_tree.search(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
    return found.withColumnRenamed("id", "vec_id")


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of every document: named phrases with their places, and all labels."""
    prepare(spark)
    found = license_scan.find_licenses(table(spark, data_dir, "documents").select("doc_id", "text"))
    labels = lambda *of: F.array_join(F.array_sort(F.array_distinct(F.concat(*of))), ",")
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min("places.start").alias("first_word"),
        F.array_max("places.start").alias("last_word"), labels("places.label").alias("base_labels"),
        labels("places.label", "detections.label").alias("labels"),
        license_scan.license_score(F.col("places"), F.col("detections")).alias("score"))


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common their links are."""
    prepare(spark)
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    found = token_alignment.align_documents(table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.tiktoken"),
                                            os.path.join(folder, "piece_bpe_32k.model"))
    return found.withColumnRenamed("id", "doc_id")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that best match the words of each benchmark item."""
    prepare(spark)
    found = lexical_search.search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select("item_id", "rank", F.col("id").alias("doc_id"), "score")
