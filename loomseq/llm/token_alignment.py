"""How the tokens of two tokenizers line up, document by document, and which ids go together.

Both tokenizers cut the same bytes: a space and the text.  Where a token of
each ends at the same byte, a group of tokens ends and its last two are linked.
For every pair of linked ids an inverted list of documents is kept as
compressed bitmaps over blocks of documents.  A pair may be linked several
times in one document, so there is one bitmap for each binary digit of that
number: the documents of a pair are the bits of all its bitmaps together, and
its links are the digits' bit counts, doubled from digit to digit.  Once these
counts are summed over all blocks, the bitmaps lead back from each pair to its
documents and return the scores there.

Only bitmaps and one row per document are shuffled, never single links, and a
block holds a bounded number of links (or one longer document).

Defined results: texts that are null or empty, or that one of the tokenizers
doesn't restore byte by byte, have no tokens, zeros and an empty digest; rows
that repeat an id are documents of their own; an empty table gives an empty one.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomseq.operators.common import broadcast_if_small
from loomseq.session import fresh_folder

#: Where the byte-level tokenizer cuts a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A block of documents ends with the one that reaches one of these; places fit into 16 bits.
BLOCK_DOCUMENTS, BLOCK_LINKS = 1 << 14, 1 << 21

DOCUMENT = [("id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("groups_sha256", pa.string())]
PAIR = [("a", pa.int32()), ("b", pa.int32()), ("bitmaps", pa.list_(pa.binary()))]
ROWS = pa.schema([("block", pa.int64()), ("place", pa.int32()), *DOCUMENT, *PAIR])
ROWS_TYPE = ("block bigint, place int, id bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, "
             "a int, b int, bitmaps array<binary>")


class Tokenizers:
    """Both tokenizers with the length of every token in bytes, and how ids are written in a list of groups."""

    def __init__(self, ranks: bytes, model: bytes):
        by_bytes = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.a = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=by_bytes, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.a_length = np.zeros(max(by_bytes.values()) + 1, np.int64)
        self.a_length[list(by_bytes.values())] = list(map(len, by_bytes))
        self.b_length = np.array(list(map(len, self.b_bytes)), np.int64)
        a, b = range(len(self.a_length)), range(len(pieces))
        self.written = [f"{mark}{i}" for mark, ids in ((";", a), (",", a), ("|", b), (",", b)) for i in ids]

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids of both tokenizers, none if either doesn't restore the text."""
        if not text:
            return [], []
        line = (" " + text).encode()
        a, b = self.a.encode_ordinary(" " + text), self.b.encode(text)
        same = self.a.decode_bytes(a) == line and b"".join(map(self.b_bytes.__getitem__, b)) == line
        return (a, b) if same else ([], [])


@lru_cache(1)
def tokenizers(ranks: bytes, model: bytes) -> Tokenizers:
    return Tokenizers(ranks, model)


def align(tok: Tokenizers, texts: list[str | None]) -> tuple[dict[str, np.ndarray | list], np.ndarray, np.ndarray, np.ndarray]:
    """Columns of ``DOCUMENT`` without the id, and the links of all texts: number of the text, a and b."""
    found = [tok.encode(text) for text in texts]
    n_a, n_b = (np.array([len(x[k]) for x in found], np.int64) for k in (0, 1))
    a, b = (np.fromiter((i for x in found for i in x[k]), np.int64, n.sum()) for k, n in ((0, n_a), (1, n_b)))
    # All texts in a row: both sequences cover the same bytes, so a text's end is a common end.
    ends_a, ends_b = np.cumsum(tok.a_length[a]), np.cumsum(tok.b_length[b])
    at = np.searchsorted(ends_b, ends_a)
    last_a = np.flatnonzero(ends_b[at] == ends_a) if len(a) else np.zeros(0, np.int64)
    last_b = at[last_a]
    text = np.repeat(np.arange(len(texts)), n_a)[last_a]
    # Ids in the order in which the groups are written, each with the mark before it.
    group_a, group_b = (np.searchsorted(last, np.arange(n)) for last, n in ((last_a, len(a)), (last_b, len(b))))
    next_a, next_b = np.append(0, last_a + 1), np.append(0, last_b + 1)
    written = np.zeros(len(a) + len(b), np.int64)
    written[np.arange(len(a)) + next_b[group_a]] = a + np.where(np.isin(np.arange(len(a)), next_a), 0, len(tok.a_length))
    written[np.arange(len(b)) + next_a[group_b + 1]] = (
        b + 2 * len(tok.a_length) + np.where(np.isin(np.arange(len(b)), next_b), 0, len(tok.b_length)))
    parts, cuts = list(map(tok.written.__getitem__, written.tolist())), np.append(0, np.cumsum(n_a + n_b))
    digest = [hashlib.sha256("".join(parts[x:y])[1:].encode()).hexdigest() if y > x else "" for x, y in zip(cuts, cuts[1:])]
    columns = {"n_a": n_a, "n_b": n_b, "n_groups": np.bincount(text, minlength=len(texts)), "groups_sha256": digest}
    return columns, text, a[last_a], b[last_b]


def pack(places: np.ndarray) -> bytes:
    """A bitmap of ascending places, as plain bits or as a list of places, whichever is shorter."""
    if len(places) and 2 * len(places) > places[-1] // 8 + 1:
        bits = np.zeros(places[-1] + 1, bool)
        bits[places] = True
        return b"\1" + np.packbits(bits).tobytes()
    return b"\0" + places.astype(np.uint16).tobytes()


def unpack(bitmap: bytes) -> np.ndarray:
    """The places of a packed bitmap."""
    if bitmap[0]:
        return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8, offset=1)))
    return np.frombuffer(bitmap, np.uint16, offset=1).astype(np.int64)


def pair_counts(bitmaps: list[bytes]) -> tuple[int, int]:
    """Documents and links of one pair in one block."""
    digits = [unpack(b) for b in bitmaps]
    every = np.zeros(1 + max(int(d[-1]) if len(d) else 0 for d in digits), bool)
    for places in digits:
        every[places] = True
    return int(every.sum()), sum(len(d) << k for k, d in enumerate(digits))


def pair_rows(block: int, place: np.ndarray, a: np.ndarray, b: np.ndarray, size_b: int) -> pa.RecordBatch:
    """The bitmaps of every pair in one block, from its links."""
    key, times = np.unique((a * size_b + b) * BLOCK_DOCUMENTS + place, return_counts=True)
    pair, place = np.divmod(key, BLOCK_DOCUMENTS)
    pairs = np.unique(pair)
    bitmaps = [[] for _ in pairs]
    for digit in range(int(times.max(initial=0)).bit_length()):
        held = np.flatnonzero(times >> digit & 1)
        cuts, places = np.append(np.searchsorted(pair[held], pairs), len(held)), place[held]
        for row in np.flatnonzero(np.maximum.reduceat(times, np.searchsorted(pair, pairs)) >> digit):
            bitmaps[row].append(pack(places[cuts[row]:cuts[row + 1]]))
    return rows({"block": np.full(len(pairs), block), "a": pairs // size_b, "b": pairs % size_b, "bitmaps": bitmaps})


def rows(columns: dict) -> pa.RecordBatch:
    n = len(columns["block"])
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in ROWS], schema=ROWS)


def write_alignment(docs: DataFrame, ranks: bytes, model: bytes) -> DataFrame:
    """One row per document of (id, text), and one per block and pair of linked ids, in the shared folder."""
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast((ranks, model))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tok = tokenizers(*sent.value)
        block, size, links, held = TaskContext.get().partitionId() << 32, 0, [], 0
        for batch in batches:
            start = 0
            while start < batch.num_rows:
                part = batch.slice(start, BLOCK_DOCUMENTS - size)
                columns, text, a, b = align(tok, part.column(1).to_pylist())
                yield rows({"block": np.full(part.num_rows, block), "place": size + np.arange(part.num_rows), "id": part.column(0), **columns})
                links.append((size + text, a, b))
                start, size, held = start + part.num_rows, size + part.num_rows, held + len(text)
                if size == BLOCK_DOCUMENTS or held >= BLOCK_LINKS:
                    yield pair_rows(block, *map(np.concatenate, zip(*links)), len(tok.b_length))
                    block, size, links, held = block + 1, 0, [], 0
        if held:
            yield pair_rows(block, *map(np.concatenate, zip(*links)), len(tok.b_length))

    folder = fresh_folder(spark, "token-alignment")
    docs.mapInArrow(aligned, ROWS_TYPE).write.parquet(folder)
    return spark.read.parquet(folder)


def pair_table(alignment: DataFrame) -> DataFrame:
    """(a, b, documents, links, best) of every pair of linked ids; best: no other pair of its b has more links."""
    def counted(bitmaps: pa.Array) -> pa.Array:
        found = [pair_counts(b) for b in bitmaps.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], ["documents", "links"])

    counts = alignment.filter("bitmaps is not null").select("a", "b", F.arrow_udf(counted, "struct<documents:bigint,links:bigint>")("bitmaps").alias("n"))
    pairs = counts.groupBy("a", "b").agg(F.sum("n.documents").alias("documents"), F.sum("n.links").alias("links")).checkpoint()
    most = pairs.groupBy(F.col("b").alias("of")).agg(F.max("links").alias("most"))
    return pairs.join(most, F.col("b") == F.col("of")).select("a", "b", "documents", "links", (F.col("links") == F.col("most")).alias("best"))


def returned_scores(alignment: DataFrame, pairs: DataFrame) -> DataFrame:
    """(block, place, n_best, count_sum): what the pairs of a document add up to over its links."""
    def summed(group: pa.Table) -> pa.Table:
        best, total = np.zeros(BLOCK_DOCUMENTS, np.int64), np.zeros(BLOCK_DOCUMENTS, np.int64)
        for bitmaps, links, is_best in zip(group["bitmaps"].to_pylist(), group["links"].to_pylist(), group["best"].to_pylist()):
            for digit, bitmap in enumerate(bitmaps):
                places = unpack(bitmap)
                total[places] += links << digit
                best[places] += is_best << digit
        place = np.flatnonzero(total)
        return pa.table({"block": pa.array(np.full(len(place), group["block"][0].as_py())), "place": pa.array(place, pa.int32()),
                         "n_best": pa.array(best[place]), "count_sum": pa.array(total[place])})

    held = alignment.filter("bitmaps is not null").select("block", "a", "b", "bitmaps")
    known = pairs.select(F.col("a").alias("_a"), F.col("b").alias("_b"), "links", "best").checkpoint()
    scored = held.join(broadcast_if_small(known), (F.col("a") == F.col("_a")) & (F.col("b") == F.col("_b")))
    return scored.select("block", "bitmaps", "links", "best").groupBy("block").applyInArrow(
        summed, "block bigint, place int, n_best bigint, count_sum bigint")


def align_documents(docs: DataFrame, ranks_path: str, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokens, groups and links of every document, with a digest of its groups and how common its links are.

    ``ranks_path`` names the byte-level vocabulary (a), ``model_path`` the
    SentencePiece one (b).  Result: id, n_a, n_b, n_groups, n_links, n_best
    (links that are the most common of their b), count_sum and groups_sha256.
    """
    with open(ranks_path, "rb") as ranks, open(model_path, "rb") as model:
        alignment = write_alignment(docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")), ranks.read(), model.read())
    scores = returned_scores(alignment, pair_table(alignment))
    texts = alignment.filter("place is not null").select("block", "place", *[name for name, _ in DOCUMENT])
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return texts.join(scores, ["block", "place"], "left").select(
        "id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), count("n_best"), count("count_sum"), "groups_sha256")
