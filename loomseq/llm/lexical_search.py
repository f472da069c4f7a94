"""Ranked search by words: the documents that score highest for each query.

A query's terms are looked up in an inverted index that is cut into blocks of
documents.  Within a block, the query's short lists are summed first, term at a
time, into accumulators.  These then act as one more list with a known upper
bound: the search goes on document at a time through the long lists, the
strongest first, and leaves a document, or a whole range of them, as soon as
its sum and the bounds of the lists still to come can't reach the lowest of
the best scores found so far.

Score of a document: over the query's distinct terms, the sum of
``w * ((1000000000 * tf) // (1000 * tf + 20 * m))`` with
``w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` and
``m = 50 + (50 * n * N) // L``; N documents have terms, L in all, n in this one.

Queries are taken in blocks of bounded size, each against all documents, so any
number of them works.  The index holds the terms of one block of queries.

Defined results: a null or empty text has no terms and is never found; queries
that share an id are one query with the terms of all; equal scores go by
ascending id, null last; rows that repeat an id are documents of their own; an
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomseq.llm.plain_words import plain_words
from loomseq.session import fresh_folder

#: Bytes of query text that are searched at a time.
QUERY_BYTES = 4 << 20
#: A block of the index ends with the document that reaches one of these.
BLOCK_DOCUMENTS, BLOCK_HITS = 1 << 14, 1 << 21
#: Documents that are passed over together.
RANGE = 2048
#: Lists of at most this share of a block's documents are short.
SHORT = 1 / 32

NO_ID = np.iinfo(np.int64).max
INDEX = ("ids array<bigint>, n_terms array<bigint>, df array<bigint>, docs array<int>, tf array<int>")
FOUND = "query int, id bigint, score bigint"


def index_block(ids: list[int], n_terms: list[int], hits: list[np.ndarray], terms: int) -> pa.RecordBatch:
    """One row of the index: documents, and for every term in turn the places of those that hold it."""
    doc = np.repeat(np.arange(len(ids)), [len(h) for h in hits])
    key, tf = np.unique(np.concatenate(hits) * len(ids) + doc, return_counts=True)
    df = np.bincount(key // len(ids), minlength=terms)
    columns = [ids, n_terms, df, key % len(ids), tf]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32()]
    return pa.RecordBatch.from_arrays([pa.array([c], pa.list_(k)) for c, k in zip(columns, kinds)],
                                      ["ids", "n_terms", "df", "docs", "tf"])


def write_index(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """The inverted index of (id, text) for the terms of ``vocabulary``, written to the shared folder."""
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast(vocabulary)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, terms = sent.value.get, len(sent.value)
        ids, n_terms, hits, held = [], [], [], 0
        for batch in batches:
            for i, text in zip(batch.column(0), batch.column(1)):
                words = plain_words(text.as_buffer().to_pybytes() if text.is_valid else None)
                if not words:
                    continue
                found = np.array([t for t in map(place, words) if t is not None], np.int64)
                ids.append(i.as_py() if i.is_valid else NO_ID)
                n_terms.append(len(words))
                hits.append(found)
                held += len(found)
                if len(ids) >= BLOCK_DOCUMENTS or held >= BLOCK_HITS:
                    yield index_block(ids, n_terms, hits, terms)
                    ids, n_terms, hits, held = [], [], [], 0
        if ids:
            yield index_block(ids, n_terms, hits, terms)

    folder = fresh_folder(spark, "lexical-index")
    docs.mapInArrow(blocks, INDEX).write.parquet(folder)
    return spark.read.parquet(folder)


class Best:
    """The highest scores so far, at most ``k`` of them."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids, self.least = k, np.zeros(0, np.int64), np.zeros(0, np.int64), 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        if len(scores) > self.k:
            first = np.lexsort((ids, -scores))[:self.k]
            scores, ids = scores[first], ids[first]
        self.scores, self.ids = scores, ids
        if len(scores) == self.k:
            self.least = int(scores.min())


class Block:
    """One block of the index with the scores that each list adds."""

    def __init__(self, ids, n_terms, df, docs, tf, weight: np.ndarray, documents: int, words: int):
        self.ids, self.docs = ids, docs
        m = 50 + (50 * n_terms * documents) // words
        self.adds = np.repeat(weight, df) * ((1_000_000_000 * tf) // (1000 * tf + 20 * m[docs]))
        self.ends = np.cumsum(df)
        self.df = df
        self.cuts = np.arange(0, len(ids) + RANGE, RANGE)
        self.long: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def list(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of the documents with ``term``, ascending, and what it adds to their scores."""
        at = slice(self.ends[term] - self.df[term], self.ends[term])
        return self.docs[at], self.adds[at]

    def ranges(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """Where each range of documents starts in the list of ``term``, and the most that it adds there."""
        if term not in self.long:
            docs, adds = self.list(term)
            starts = np.searchsorted(docs, self.cuts)
            most = np.array([adds[a:b].max(initial=0) for a, b in zip(starts, starts[1:])])
            self.long[term] = starts, most
        return self.long[term]

    def search(self, terms: np.ndarray, best: Best) -> None:
        """Offer ``best`` all documents of the block that may belong to it."""
        terms = terms[self.df[terms] > 0]
        short = self.df[terms] <= SHORT * len(self.ids)
        sums = np.zeros(len(self.ids), np.int64)
        for term in terms[short]:
            docs, adds = self.list(term)
            sums[docs] += adds
        lists = [(*self.list(t), *self.ranges(t)) for t in terms[~short]]
        for r, (start, end) in enumerate(zip(self.cuts, np.minimum(self.cuts[1:], len(self.ids)))):
            score = sums[start:end]
            order = sorted(lists, key=lambda x: -x[3][r])
            rest = int(sum(x[3][r] for x in order))
            alive = np.flatnonzero(score + rest >= best.least)
            for docs, adds, starts, most in order:
                if not len(alive):
                    break
                here, add = docs[starts[r]:starts[r + 1]] - start, adds[starts[r]:starts[r + 1]]
                if len(alive) * 8 < len(here):  # look the few documents up in the long list
                    at = np.minimum(np.searchsorted(here, alive), len(here) - 1)
                    score[alive] += np.where(here[at] == alive, add[at], 0)
                else:
                    score[here] += add
                rest -= int(most[r])
                alive = alive[score[alive] + rest >= best.least]
            if len(alive):
                best.add(score[alive], self.ids[start:end][alive])


def search_index(index: DataFrame, queries: list[np.ndarray], weight: np.ndarray, documents: int, words: int, k: int) -> DataFrame:
    """(query, id, score): the ``k`` best documents of every partition of the index for each query."""
    sent = index.sparkSession.sparkContext.broadcast((queries, weight))

    def best_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weight = sent.value
        best = [Best(k) for _ in queries]
        for batch in batches:
            for row in range(batch.num_rows):
                lists = [batch.column(c)[row].values.to_numpy(zero_copy_only=False).astype(np.int64) for c in range(5)]
                block = Block(*lists, weight, documents, words)
                for terms, found in zip(queries, best):
                    block.search(terms, found)
        ids = np.concatenate([b.ids for b in best])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best)), [len(b.ids) for b in best]), pa.int32()),
             pa.array(ids, pa.int64(), mask=ids == NO_ID), pa.array(np.concatenate([b.scores for b in best]), pa.int64())],
            ["query", "id", "score"])

    return index.mapInArrow(best_of, FOUND)


def query_blocks(queries: DataFrame) -> Iterator[list]:
    """Rows of ``queries`` (item, text) in lists of at most QUERY_BYTES of text, or of one longer row."""
    held, size = [], 0
    for row in queries.toLocalIterator():
        length = len((row["text"] or "").encode())
        if held and size + length > QUERY_BYTES:
            yield held
            held, size = [], 0
        held.append(row)
        size += length
    if held:
        yield held


def search(docs: DataFrame, queries: DataFrame, k: int = 50, id_column: str = "doc_id", text_column: str = "text",
           item_column: str = "item_id", query_column: str = "text") -> DataFrame:
    """(item, rank, id, score): the ``k`` documents with the highest scores above 0 for each query, ranked from 1."""
    spark: SparkSession = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    asked = queries.groupBy(F.col(item_column).alias("item")).agg(
        F.concat_ws(" ", F.array_sort(F.collect_set(query_column))).alias("text"))
    found = []
    for block in query_blocks(asked):
        words = [sorted(set(plain_words(row["text"].encode()))) for row in block]
        vocabulary = {w: i for i, w in enumerate(sorted(set().union(*words)))}
        if not vocabulary:
            continue
        index = write_index(texts, vocabulary)
        documents, total = index.agg(F.sum(F.size("ids")), F.sum(F.aggregate("n_terms", F.lit(0).cast("long"), lambda a, n: a + n))).first()
        if not documents:
            continue
        df = np.zeros(len(vocabulary), np.int64)
        for term, n in index.select(F.posexplode("df").alias("term", "n")).groupBy("term").agg(F.sum("n")).collect():
            df[term] = n
        weight = np.floor(1000 * np.log((2 * documents + 2) / (2 * df + 1))).astype(np.int64)
        best = search_index(index, [np.array([vocabulary[w] for w in q], np.int64) for q in words], weight, documents, total, k)
        items = spark.createDataFrame([(i, row["item"]) for i, row in enumerate(block)],
                                      f"query int, item {asked.schema['item'].dataType.simpleString()}")
        # Parts of a query's candidates are cut first, so that no task holds those of all partitions.
        order = [F.desc("score"), F.col("id").asc_nulls_last()]
        part = F.pmod(F.xxhash64("id"), F.lit(16))
        for keys in (["query", part], ["query"]):
            best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).filter(F.col("rank") <= k)
        found.append(best.join(F.broadcast(items), "query").select(F.col("item").alias(item_column), "rank", "id", "score"))
    kind = asked.schema["item"].dataType.simpleString()
    return reduce(DataFrame.unionAll, found) if found else spark.createDataFrame([], f"{item_column} {kind}, rank int, id bigint, score bigint")
