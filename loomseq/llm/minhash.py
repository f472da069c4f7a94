"""Near-duplicate documents by b-bit MinHash.

A text's set holds its distinct sequences of five words.  Of 128 minima per
set, groups of four make the band keys that bring alike sets together; then
only the low four bits of each minimum are kept, packed into eight numbers.
Counting equal bits estimates the similarity of a candidate pair, corrected
for chance matches.

Equal sets are one node from the start.  Each node first meets only the
smallest node of its bands; estimates near or above the threshold join the two
in a cluster.  What then still shares a band across two clusters is compared
pair by pair, so that all candidate pairs lie within clusters, without a list
of a group's pairs.  Links are confirmed on the full sets: clusters are cut
into parts of bounded size, an index of a part's sequences counts what its
sets have in common, and only links that join something are returned.

Defined results: a text without words has an empty set and is linked with
nothing; rows that repeat an id are the same document; a null id is never the
smallest of a component that has others; an empty table gives an empty one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomseq.llm.bloom import bloom_filter, may_contain
from loomseq.llm.components import components
from loomseq.llm.words import mixed, shingles

HASHES, BAND, BITS = 128, 4, 4
PER_WORD = 64 // BITS
#: An estimate's standard deviation is 0.04; pairs this far below the threshold are still candidates.
MARGIN = 0.2
#: Sets of a cluster that are compared in one task.
PART = 400

_random = np.random.default_rng(128)
FACTOR = _random.integers(0, 1 << 31, (HASHES, 1), np.uint32) * np.uint32(2) + np.uint32(1)
OFFSET = _random.integers(0, 1 << 32, (HASHES, 1), np.uint32)


def minima(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of each of the hash functions over a set that isn't empty."""
    x, least = (hashes >> np.uint64(32)).astype(np.uint32), np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(x), 2048):
        np.minimum(least, ((x[start:start + 2048] ^ OFFSET) * FACTOR).min(axis=1), out=least)
    return least


def node_of(hashes: np.ndarray) -> int:
    """A number for the whole set."""
    return int(mixed(mixed(hashes + np.uint64(1)).sum(keepdims=True)).view(np.int64)[0])


SKETCH = "struct<n:bigint,node:bigint,bands:array<bigint>,bits:array<bigint>>"


def sketch(texts: pa.Array) -> pa.Array:
    """Size and number of each text's set, its band keys and the packed low bits."""
    n, node = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    least = np.zeros((len(texts), HASHES), np.uint32)
    for i, text in enumerate(texts):
        found = shingles(text.as_py())
        if len(found):
            n[i], node[i], least[i] = len(found), node_of(found), minima(found)
    groups = least.reshape(len(texts), -1, BAND).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, groups.shape[1] + 1, dtype=np.uint64), groups.shape[:2])
    for k in range(BAND):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + groups[:, :, k])
    low = (least.astype(np.uint64) & np.uint64((1 << BITS) - 1)).reshape(len(texts), -1, PER_WORD)
    packed = np.bitwise_or.reduce(low << np.arange(0, 64, BITS, dtype=np.uint64), axis=2)

    def lists(values: np.ndarray) -> pa.Array:
        offsets = np.concatenate([[0], np.cumsum(np.where(n > 0, values.shape[1], 0))])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values[n > 0].ravel().view(np.int64)))

    return pa.StructArray.from_arrays([pa.array(n), pa.array(node), lists(keys), lists(packed)], ["n", "node", "bands", "bits"])


def estimated_similarity(a: Column, b: Column) -> Column:
    """Similarity from the packed bits of two sets, less the matches that chance gives."""
    differ = F.lit(0)
    for k in range(HASHES // PER_WORD):
        x = F.get(a, F.lit(k)).bitwiseXOR(F.get(b, F.lit(k)))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        differ = differ + F.bit_count(x.bitwiseAND(F.lit(0x1111111111111111)))
    chance = 1 / (1 << BITS)
    return (1 - differ / HASHES - chance) / (1 - chance)


def full_sets(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, hashes) of the sets in ``nodes``.

    The texts are read again; a Bloom filter of the nodes picks the sets that
    leave the scan, and a join removes its false positives.
    """
    sent = texts.sparkSession.sparkContext.broadcast(bloom_filter(nodes, "node"))

    def sets(texts: pa.Array) -> pa.Array:
        nodes, found, seen = [], [], {None}
        for text in texts:
            hashes = shingles(text.as_py())
            node = node_of(hashes) if len(hashes) else None
            if node in seen or not may_contain(sent.value, np.array([node]))[0]:
                node = None
            seen.add(node)
            nodes.append(node)
            found.append(None if node is None else hashes.tobytes())
        return pa.StructArray.from_arrays([pa.array(nodes, pa.int64()), pa.array(found, pa.binary())], ["node", "hashes"])

    kept = texts.select(F.arrow_udf(sets, "struct<node:bigint,hashes:binary>")("text").alias("s")).select("s.*").filter("node is not null")
    return kept.dropDuplicates(["node"])


def joining_links(percent: int):
    """A function of one group of sets: links between its asking sets and the others that join two roots."""
    def links(group: pa.Table) -> pa.Table:
        sets = [np.frombuffer(h.as_buffer(), np.uint64) for h in group["hashes"]]
        node, root, asks = (group[c].to_numpy() for c in ("node", "root", "asks"))
        size = np.array([len(x) for x in sets])
        every = np.concatenate(sets)
        order = np.argsort(every, kind="stable")
        every, owner = every[order], np.repeat(np.arange(len(sets)), size)[order]
        found = []
        for i in np.flatnonzero(asks):
            first, end = np.searchsorted(every, sets[i], "left"), np.searchsorted(every, sets[i], "right")
            # The places first..end of every sequence, one after another.
            count = end - first
            places = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            both = np.bincount(owner[places], minlength=len(sets))
            near = (100 * both >= percent * (size[i] + size - both)) & (root != root[i])
            for r, at in zip(*np.unique(root[near], return_index=True)):
                found.append((node[i], node[near][at]))
            root = np.where(np.isin(root, root[near]), root[i], root)
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return links


def confirmed_links(clusters: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect the nodes of each cluster (node, root) as far as their full sets are alike."""
    named = clusters.union(clusters.select("root", "root").distinct())
    held = (full_sets(texts, named.select("node")).join(named.withColumnRenamed("root", "cluster"), "node")
            .select("node", "hashes", "cluster").checkpoint())
    parts = held.groupBy(F.col("cluster").alias("of")).agg(F.ceil(F.count(F.lit(1)) / PART).cast("int").alias("parts"))
    held = held.join(parts, F.col("cluster") == F.col("of")).withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    compare = joining_links(percent)
    near = (held.select("cluster", "part", "node", F.col("node").alias("root"), F.lit(True).alias("asks"), "hashes")
            .groupBy("cluster", "part").applyInArrow(compare, "a long, b long").checkpoint())
    # In clusters of several parts, all but the largest component ask the other parts too.
    split = held.filter("parts > 1").join(components(near), "node", "left").withColumn("root", F.coalesce("root", "node"))
    largest = (split.groupBy("cluster", "root").count().groupBy(F.col("cluster").alias("of")).agg(F.max_by("root", F.struct("count", "root")).alias("largest")))
    split = split.drop("of").join(largest, F.col("cluster") == F.col("of"))
    every = lambda name: F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias(name)
    rows = lambda df, asks, *where: df.select("cluster", *where, "node", "root", F.lit(asks).alias("asks"), "hashes")
    asking = rows(split.filter("root != largest"), True, every("part"), F.col("part").alias("from"))
    asked = rows(split, False, F.col("part"), every("from"))
    return near.union(asking.union(asked).groupBy("cluster", "part", "from").applyInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, percent: int = 75, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) of every row; ids of a component are linked, and its smallest one names it."""
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    rows = texts.select("id", F.arrow_udf(sketch, SKETCH)("text").alias("s")).select("id", "s.*").checkpoint()
    nodes = rows.filter("n > 0").select("node", "n", "bits", "bands").dropDuplicates(["node"]).checkpoint()
    bits, bands = nodes.drop("bands"), nodes.select("node", F.explode("bands").alias("band"))
    near = (estimated_similarity(F.col("a_bits"), F.col("b_bits")) >= percent / 100 - MARGIN) & (
        100 * F.least("a_n", "b_n") >= percent * F.greatest("a_n", "b_n"))
    named = lambda df, side: df.select(*[F.col(c).alias(f"{side}_{c}" if c != "node" else side) for c in df.columns])

    first = bands.groupBy("band").agg(F.min("node").alias("a"), F.max("node").alias("last")).filter("a != last").drop("last")
    stars = (bands.join(first, "band").filter("node != a").select("a", F.col("node").alias("b")).distinct()
             .join(named(bits, "b"), "b").join(named(bits, "a"), "a").filter(near).select("a", "b").checkpoint())
    placed = bands.join(components(stars), "node", "left").withColumn("root", F.coalesce("root", "node"))
    between = placed.groupBy("band").agg(F.min("root").alias("x"), F.max("root").alias("y")).filter("x != y").select("band")
    open_nodes = placed.join(between, "band").join(bits, "node").checkpoint()
    rest = (named(open_nodes, "a").join(named(open_nodes, "b"), (F.col("a_band") == F.col("b_band")) & (F.col("a_root") < F.col("b_root")) & near)
            .select("a", "b").distinct())
    roots = components(confirmed_links(components(stars.union(rest)), texts, percent))

    placed = rows.select("id", "n", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = placed.filter("n > 0").groupBy("root").agg(F.min("id").alias("component_id"))
    return (placed.withColumn("root", F.when(F.col("n") > 0, F.col("root"))).join(names, "root", "left")
            .select("id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")))
