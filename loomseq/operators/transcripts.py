"""Fragment counts per transcript by maximum likelihood.

A fragment often fits several isoforms.  Fragments that fit the same set of
transcripts are merged into one row with their number, so what is left of a
sample and contig is as large as the annotation, whatever the read volume.
All rounds of the estimation then run inside one task per sample and contig:
fragments only link transcripts of one contig, so the contigs are independent.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomseq.functions.sam import aligned_blocks
from loomseq.operators.common import broadcast_if_small
from loomseq.operators.counting import fragment_rows
from loomseq.operators.intervals import overlap_join
from loomseq.sources.annotation import transcripts

#: Estimated counts below this are 0.
LEAST_COUNT = 1e-6


def transcript_models(refflat: DataFrame) -> DataFrame:
    """Distinct transcripts: ``tx, contig, strand, exon_starts, exon_ends,
    tx_start, length`` (exon bases) and ``tx_key``, a number for each."""
    key = ["tx", "contig", "strand", "exon_starts", "exon_ends"]
    bases = F.aggregate(F.zip_with("exon_starts", "exon_ends", lambda s, e: e - s + 1), F.lit(0).cast("bigint"), lambda a, n: a + n)
    return transcripts(refflat).groupBy(*key).agg(F.min("tx_start").alias("tx_start")).select(
        *key, "tx_start", bases.alias("length"), F.xxhash64(*key).alias("tx_key"))


def fitting_fragments(alignments: DataFrame, models: DataFrame) -> DataFrame:
    """``sample, contig, fits, fragments``: how many uniquely mapped fragments
    fit exactly the transcripts in ``fits`` (``tx_key, length`` pairs).

    Every block of every mapped mate must lie inside one exon, and every skipped
    stretch must be the gap between two consecutive exons.  A block is tested on
    its own: it lies in an exon, and unless it is the last it ends with the exon
    and the next block starts with the next exon.  A transcript fits when all
    blocks of the fragment pass.
    """
    whole = Window.partitionBy("sample", "qname")
    rows = fragment_rows(alignments).filter("mapped").withColumn("blocks", aligned_blocks("pos", "cigar"))
    rows = (rows.withColumn("n_blocks", F.sum(F.size("blocks")).over(whole)).withColumn("frag_nh", F.max("nh").over(whole))
            .filter("frag_nh = 1"))
    blocks = rows.select("sample", "qname", "n_blocks", F.col("rname").alias("contig"), F.explode(F.transform(
        "blocks", lambda b, i: F.struct(b["start"].alias("start"), b["end"].alias("end"), F.get("blocks", i + 1)["start"].alias("next")))).alias("b"),
    ).select("sample", "qname", "n_blocks", "contig", F.col("b.start").alias("b_start"), F.col("b.end").alias("b_end"), F.col("b.next").alias("b_next"))
    exons = models.select("contig", "tx_key", "length", F.explode(F.transform(
        "exon_starts", lambda s, i: F.struct(s.alias("start"), F.get("exon_ends", i).alias("end"), F.get("exon_starts", i + 1).alias("next")))).alias("e"),
    ).select("contig", "tx_key", "length", F.col("e.start").alias("e_start"), F.col("e.end").alias("e_end"), F.col("e.next").alias("e_next"))
    inside = (F.col("b_start") >= F.col("e_start")) & (F.col("b_end") <= F.col("e_end"))
    goes_on = F.col("b_next").isNull() | ((F.col("b_end") == F.col("e_end")) & (F.col("b_next") == F.col("e_next")))
    passed = overlap_join(blocks, exons, ["contig"], ("b_start", "b_end"), ("e_start", "e_end")).filter(inside & F.coalesce(goes_on, F.lit(False)))
    fits = (passed.groupBy("sample", "qname", "contig", "tx_key", "length").agg(F.count(F.lit(1)).alias("n"), F.first("n_blocks").alias("n_blocks"))
            .filter("n = n_blocks"))
    return (fits.groupBy("sample", "qname", "contig").agg(F.sort_array(F.collect_list(F.struct("tx_key", "length"))).alias("fits"))
            .groupBy("sample", "contig", "fits").agg(F.count(F.lit(1)).alias("fragments")))


def share_fragments(member: np.ndarray, group: np.ndarray, fragments: np.ndarray, length: np.ndarray, rounds: int) -> np.ndarray:
    """Maximum-likelihood counts of transcripts.

    ``group[i]`` fragments' merged row fits transcript ``member[i]``.  Each round
    splits the fragments of every row in proportion to count / length.
    """
    count = np.full(len(length), fragments.sum() / max(1, len(length)))
    for _ in range(rounds):
        rate = (count / length)[member]
        total = np.bincount(group, rate, len(fragments))
        count = np.bincount(member, rate * (fragments / total)[group], len(length))
    return np.where(count < LEAST_COUNT, 0.0, count)


def transcript_counts(fitting: DataFrame, rounds: int = 1000) -> DataFrame:
    """``sample, tx_key, count`` for every transcript that some fragment of the sample fits."""
    def estimate(rows: pa.Table) -> pa.Table:
        fits, fragments = rows["fits"].combine_chunks(), rows["fragments"].to_numpy().astype(float)
        every = fits.flatten()
        keys, first, member = np.unique(every.field("tx_key").to_numpy(), return_index=True, return_inverse=True)
        group = np.repeat(np.arange(len(fragments)), fits.value_lengths().to_numpy())
        length = every.field("length").to_numpy()[first].astype(float)
        return pa.table({"sample": pa.array([rows["sample"][0].as_py()] * len(keys), pa.string()), "tx_key": keys,
                         "count": share_fragments(member, group, fragments, length, rounds)})

    return fitting.groupBy("sample", "contig").applyInArrow(estimate, "sample string, tx_key bigint, count double")


def quantify_transcripts(alignments: DataFrame, refflat: DataFrame, rounds: int = 1000) -> DataFrame:
    """``sample, tx, contig, tx_start, length, count, tpm`` of every transcript
    that some fragment fits.  TPM is the share of count / length in its sample,
    times a million; counts below 0.000001 are 0."""
    models = transcript_models(refflat)
    counts = transcript_counts(fitting_fragments(alignments, models), rounds).withColumnRenamed("tx_key", "key")
    named = broadcast_if_small(models.select("tx_key", "tx", "contig", "tx_start", "length"))
    rates = counts.join(named, F.col("key") == F.col("tx_key")).withColumn("rate", F.col("count") / F.col("length"))
    total = F.sum("rate").over(Window.partitionBy("sample"))
    return rates.select("sample", "tx", "contig", "tx_start", "length", "count", (F.col("rate") / total * 1e6).alias("tpm"))
