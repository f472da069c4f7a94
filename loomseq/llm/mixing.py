"""Mixing sources to target weights by weighted fair queueing.

Every source shuffles its documents (by a hash, so reruns agree) and sends
them in that order, again and again up to ``max_repeats`` times.  A copy's
virtual finish time is the number of words its source has sent by then,
divided by the source's target.  The mix takes copies in the order of finish
times until the total budget is used up.

What a source sends is a prefix of its order, so one small row per source (how
many whole passes, and where the last one stops) decides for all documents;
texts are never shuffled.

Defined results: a null or empty text has size 0 and is never taken; null
sources form one source, sorted last; rows that repeat an id are taken
together; an empty table gives an empty mix.  Columns of the input that share
a name with an added one are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomseq.llm.ordering import blocks_for, running_total
from loomseq.operators.common import broadcast_if_small

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words, cut at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def shuffled_place(key: Column, seed: int) -> Column:
    """Place in a source's shuffled order, from 0 to 2**63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 1)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """(source, source_size, target) from (source, size) rows.

    Sources in ascending order, null last, get ``weights`` in turn and share
    the total size by them.  No target exceeds ``max_repeats`` times its
    source's size; the excess goes to the other sources, again by weight.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighed = (total.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
               .withColumn("most", max_repeats * F.col("source_size")))
    # Sources fill up in the order of most / weight.  The level at which the
    # others share what is left rises until the last full one, then falls.
    fuller = (Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("most").over(fuller), F.lit(0))
    sharing = F.sum("weight").over(Window.partitionBy()) - F.coalesce(F.sum("weight").over(fuller), F.lit(0))
    return (weighed.withColumn("level", left / sharing)
            .withColumn("target", F.least(F.col("most").cast("double"),
                                          F.max("level").over(Window.partitionBy()) * F.col("weight")))
            .select("source", "source_size", "target"))


def plan_mix(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3,
             seed: int = 0) -> DataFrame:
    """One row per source: its target and how far into its repeated order the mix goes.

    ``sizes`` has the columns id, source and size, and is read several times.
    Result: source, source_size, target, passes (whole ones), last_place and
    last_id (of the last document that the next pass still sends, else null).
    """
    targets = source_targets(sizes, weights, max_repeats)
    blocks = blocks_for(sizes.count())
    waiting = sizes.filter("size > 0").withColumn("place", shuffled_place(F.col("id"), seed))
    sent = running_total(waiting, ["source"], F.floor(F.col("place") / F.lit(2.0 ** 63) * blocks),
                         [F.col("place"), F.col("id")], "size", "sent")
    passes = F.sequence(F.lit(0), F.least(F.lit(max_repeats - 1), F.floor(F.col("target") / F.col("source_size")).cast("int")))
    copies = (sent.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
              .withColumn("pass", F.explode(passes))
              .withColumn("finish", (F.col("sent") + F.col("pass") * F.col("source_size")) / F.col("target"))
              .select("source", "id", "size", "place", "pass", "finish"))
    queue = running_total(copies, [], F.floor(F.col("finish") * blocks),
                          [F.col("finish"), F.col("source"), F.col("place"), F.col("id")], "size", "total")
    budget = targets.agg(F.sum("source_size").alias("budget"))
    last = (queue.join(F.broadcast(budget), F.col("total") <= F.col("budget"))
            .groupBy(F.col("source").alias("of")).agg(F.max(F.struct("pass", "place", "id")).alias("last")))
    return (targets.join(last, F.col("source").eqNullSafe(F.col("of")), "left")
            .select("source", "source_size", "target", F.coalesce("last.pass", F.lit(0)).alias("passes"),
                    F.col("last.place").alias("last_place"), F.col("last.id").alias("last_id")))


def apply_mix(docs: DataFrame, plan: DataFrame, seed: int = 0, id_column: str = "doc_id",
              source_column: str = "source") -> DataFrame:
    """Add source_size, target and copies (how often the mix takes the row) to ``docs``."""
    added = ("source_size", "target", "copies")
    kept = docs.drop(*added)
    p = broadcast_if_small(plan.select(*[F.col(c).alias(f"_{c}") for c in plan.columns]).checkpoint())
    here = F.struct(shuffled_place(F.col(id_column), seed).alias("place"), F.col(id_column).alias("id"))
    reached = here <= F.struct(F.col("_last_place").alias("place"), F.col("_last_id").alias("id"))
    return kept.join(p, F.col(source_column).eqNullSafe(F.col("_source")), "left").select(
        *kept.columns, F.col("_source_size").alias("source_size"), F.col("_target").alias("target"),
        (F.col("_passes") + F.when(F.col("_last_place").isNotNull() & reached, 1).otherwise(0)).alias("copies"))
