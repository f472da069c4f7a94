"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Shards own ``nodes`` places each on a ring; a row belongs to the shard of the
next place clockwise from the hash of its key.  Every shard holds the average
number of rows, rounded down or up, and rows that find their shard full go on
clockwise to the next place whose shard has room.  So counts differ by one at
most, and equal keys stay together as far as the bound allows.

The ring has a fixed number of slots.  Rows are counted by slot, the bounded
loads are worked out on these counts, and each row finds its shard by its rank
in its slot.  A slot that holds a third of all rows is ranked in blocks.

Defined results: null keys share a slot; rows that are equal share
a slot, in any order; an empty table gives an empty result.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomseq.llm.ordering import blocks_for, running_total

RING_SLOTS = 4096


def ring(spark: SparkSession, shards: int, nodes: int, slots: int = RING_SLOTS) -> list[tuple[int, int]]:
    """(slot, shard) of every virtual node, clockwise; the hash alone places a node."""
    places = spark.range(shards).withColumn("node", F.explode(F.sequence(F.lit(1), F.lit(nodes)))).select(
        F.pmod(F.xxhash64("id", "node"), F.lit(slots)).alias("slot"), F.xxhash64("node", "id").alias("turn"), "id")
    return [(r.slot, r.id) for r in places.orderBy("slot", "turn", "id").collect()]


def bounded_loads(counts: dict[int, int], places: list[tuple[int, int]], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Which ranks of a slot go to which shard: (slot, first rank, end rank, shard, position in the shard)."""
    rows = sum(counts.values())
    held, plan = [0] * shards, []
    limit = [rows // shards + (s < rows % shards) for s in range(shards)]
    room = [(slot, s) for slot, s in places if limit[s]]

    def put(slot: int, first: int, end: int, at: int) -> int:
        """Fill the shard of place ``at``; the first rank that found no room."""
        shard = room[at][1]
        n = min(end - first, limit[shard] - held[shard])
        if n:
            plan.append((slot, first, first + n, shard, held[shard]))
            held[shard] += n
        return first + n

    over = []
    for slot, n in sorted(counts.items()):
        rest = put(slot, 0, n, bisect_left(room, (slot, -1)) % len(room))
        if rest < n:
            over.append((slot, rest, n))
    for slot, first, end in over:
        while first < end:
            room = [(x, s) for x, s in room if held[s] < limit[s]]
            first = put(slot, first, end, bisect_left(room, (slot, -1)) % len(room))
    return plan


def assign_shards(rows: DataFrame, key: Column, order: list[Column], shards: int, nodes: int = 32) -> DataFrame:
    """Add ``shard`` and ``slot`` (place in the shard, from 0 without gaps) to ``rows``.

    ``rows`` is read three times.  ``order`` ranks the rows of one ring slot
    and must tell apart rows that differ.
    """
    spark = rows.sparkSession
    held = rows.drop("shard", "slot").withColumn(
        "_ring", F.pmod(F.xxhash64(key), F.lit(RING_SLOTS))).withColumn("_one", F.lit(1))
    counts = {r["_ring"]: r["count"] for r in held.groupBy("_ring").count().collect()}
    plan = bounded_loads(counts, ring(spark, shards, nodes), shards) if counts else []
    blocks = blocks_for(sum(counts.values()))
    spread = F.pmod(F.xxhash64(*order), F.lit(blocks))
    ranked = running_total(held, ["_ring"], spread, order, "_one", "_rank")
    parts = spark.createDataFrame(plan, "_of long, _first long, _end long, shard int, _at long")
    return (ranked.join(parts, (F.col("_ring") == F.col("_of")) & (F.col("_rank") > F.col("_first")) & (F.col("_rank") <= F.col("_end")))
            .withColumn("slot", F.col("_at") + F.col("_rank") - F.col("_first") - 1)
            .drop("_ring", "_one", "_rank", "_of", "_first", "_end", "_at"))
