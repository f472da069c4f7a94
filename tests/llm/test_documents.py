"""Operators over texts, on small rows made up for the tests."""

import hashlib
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from loomseq.llm import minhash, mixing, quality, queries, secret_scan, sharding, spotsigs
from loomseq.llm.sentencepiece_codec import Codec
from loomseq.session import shared_root

WORDS = [f"w{i}" for i in range(400)]
# Invented texts: a base, near copies, a chain of ever more changed copies, exact copies and odd ones.
BASE = " ".join(WORDS[:60])
TEXTS = [
    BASE, BASE.replace("w59", "x"), " ".join(WORDS[:60] + ["y", "z"]), BASE.upper(), BASE, " ".join(WORDS[3:66]), " ".join(WORDS[9:72]),
    " ".join(WORDS[100:103]), " ".join(WORDS[100:103]), "one", "One", "", None, " \n\t", " ".join(WORDS[200:210] * 40), "é\u00a0ü " * 30,
]


def documents(spark, texts):
    rows = [(i, t, "n", f"s{i % 3}" if i % 7 else None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, node string, source string")


def shingle_set(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


@pytest.mark.parametrize("part", [400, 2])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, part):
    monkeypatch.setattr(minhash, "PART", part)
    shared_root(spark)
    sets = [shingle_set(t) for t in TEXTS]
    names = list(range(len(TEXTS)))
    for _ in names:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    names[i] = names[j] = min(names[i], names[j])
    got = {r.id: (r.n_shingles, r.component_id) for r in minhash.near_duplicates(documents(spark, TEXTS)).collect()}
    assert got == {i: (len(s), names[i]) for i, s in enumerate(sets)}


def test_near_duplicates_of_nothing(spark):
    assert minhash.near_duplicates(documents(spark, TEXTS).limit(0)).count() == 0


def test_estimate_is_corrected_for_chance(spark):
    near = [minhash.minima(np.random.default_rng(s).integers(0, 2 ** 64, 500, np.uint64)) for s in range(2)]
    assert np.mean((near[0] & 15) == (near[1] & 15)) < 0.2
    bits = [(int(m[0]),) * 8 for m in np.zeros((2, 1), np.int64)]
    row = spark.createDataFrame([(list(bits[0]), list(bits[1]))], "a array<long>, b array<long>")
    assert row.select(minhash.estimated_similarity(F.col("a"), F.col("b"))).first()[0] == pytest.approx(1)


def test_secrets_and_redaction(spark):
    # Made-up credentials.
    texts = ["é password = 'hunter22' end", "token: abc", "AKIA" + "Q7" * 8 + "!", "x" + "0a1b2c" * 5, "key q8Zr2LmX0vTbN4sKd7WyG1hJ", "a-long-hyphenated-lower-case-name", None, ""]
    found = secret_scan.find_secrets(documents(spark, texts))
    rows = {r.doc_id: r for r in found.select("doc_id", secret_scan.spans_text(F.col("spans")).alias("s"),
                                              secret_scan.redact(F.col("text"), F.col("spans"), "#").alias("clean")).collect()}
    assert [rows[i].s for i in range(8)] == ["assign:2:22", "", "access:0:20", "hex:1:31", "entropy:4:28", "", "", ""]
    assert rows[0].clean == "é #' end" and rows[4].clean == "key #" and rows[1].clean == "token: abc" and rows[6].clean is None


def test_secrets_are_counted_by_format(spark, tmp_path):
    # Invented secrets: one text with several of a kind, one where a kind comes before an earlier listed one.
    hexadecimal, access = "0123456789abcdef" * 2, "AKIA" + "Q7" * 8
    texts = [f"{hexadecimal} {hexadecimal} {access}", f"{access} password=hunter22", f"token: {hexadecimal}", "nothing", None]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.secrets_in_documents(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(r.n_assign, r.n_access, r.n_hex) for r in found] == [(0, 1, 2), (1, 1, 0), (1, 0, 1), (0, 0, 0), (0, 0, 0)]


def test_window_entropy_equals_recounting(spark):
    rng = np.random.default_rng(5)
    tokens = ["".join(rng.choice(list("abcdef0123"), rng.integers(20, 45))) for _ in range(60)]

    def highest(t):
        parts = [np.unique(list(t[i:i + 20]), return_counts=True)[1] / 20 for i in range(len(t) - 19)]
        return max(-(p * np.log2(p)).sum() for p in parts)

    rows = spark.createDataFrame([(t,) for t in tokens], "t string")
    got = [r[0] for r in rows.select(secret_scan.window_entropy_reaches(F.col("t"), F.lit(3.05))).collect()]
    assert got == [bool(highest(t) >= 3.05) for t in tokens] and len(set(got)) == 2


def test_mix_fills_small_sources_and_reaches_targets(spark):
    shared_root(spark)
    # Source a may give 3 times its 10 words; the rest of 1,210 words is shared 2 to 3.
    rows = [(i, s, 1) for i, (s, n) in enumerate([("a", 10), ("b", 600), (None, 600)]) for _ in range(1) for i in range(n)]
    sizes = spark.createDataFrame([(k, s, z) for k, (_, s, z) in enumerate(rows)], "id long, source string, size long")
    mixed = mixing.apply_mix(sizes, mixing.plan_mix(sizes), id_column="id").groupBy("source").agg(
        F.first("target").alias("target"), F.sum(F.col("copies") * F.col("size")).alias("taken")).collect()
    got = {r.source: (r.target, r.taken) for r in mixed}
    assert got["a"] == (30, 30)
    assert got["b"][0] == pytest.approx(472) and got[None][0] == pytest.approx(708)
    assert all(abs(target - taken) <= 1 for target, taken in got.values())


def test_mix_of_nothing_and_of_empty_texts(spark):
    shared_root(spark)
    sizes = spark.createDataFrame([(1, "a", 0), (None, None, 0)], "id long, source string, size long")
    for rows in (sizes, sizes.limit(0)):
        assert {r.copies for r in mixing.apply_mix(rows, mixing.plan_mix(rows), id_column="id").collect()} <= {0}


def test_shards_are_full(spark):
    rows = spark.createDataFrame([(i, 7 if i < 300 else i) for i in range(1003)], "id long, key long")
    got = sharding.assign_shards(rows, F.col("key"), [F.col("id")], 10, nodes=8).toPandas()
    counts = got.groupby("shard").slot.agg(["count", "min", "max", "nunique"])
    assert sorted(counts["count"]) == [100] * 7 + [101] * 3
    assert (counts["min"] == 0).all() and (counts["max"] == counts["count"] - 1).all() and (counts["nunique"] == counts["count"]).all()
    assert sharding.assign_shards(rows.limit(0), F.col("key"), [F.col("id")], 10).count() == 0


def test_overflow_goes_on_clockwise():
    # Six rows for three shards: five at slot 5 fill the shard at 10, then that at 20, then what is left at 30.
    plan = sharding.bounded_loads({5: 5, 25: 1}, [(10, 0), (20, 1), (30, 2)], 3)
    assert plan == [(5, 0, 2, 0, 0), (25, 0, 1, 2, 0), (5, 2, 4, 1, 0), (5, 4, 5, 2, 1)]


def test_fingerprints(spark):
    text = "The quick brown fox jumps over the lazy old dog. A cat sat there and slept all afternoon long"
    rows = documents(spark, [text, text, text + ". Rain fell hard", "wholly other words stand here alone", "one", "", None, "the " * 5000]).select(
        "doc_id", spotsigs.signatures(F.col("text")).alias("s"))
    a = rows.filter("doc_id = 0").select(F.col("s").alias("t"))
    near = {r.doc_id: (r.n, r.f) for r in rows.join(F.broadcast(a)).select("doc_id", spotsigs.likeness(F.col("s"), F.col("t")).alias("n"), spotsigs.fingerprint(F.col("s")).alias("f")).collect()}
    assert near[1] == near[0] and near[0][0] == 1 and 0.5 < near[2][0] < 1
    assert near[3][0] == near[4][0] == near[5][0] == 0 and len(near[4][1]) == 8 and near[5][1] == near[6][1] == ""


def test_quality_on_held_out_documents():
    rng = np.random.default_rng(3)
    good = lambda: " ".join("".join(rng.choice(list("abcdeilmnorst"), rng.integers(2, 9))) for _ in range(rng.integers(5, 400)))
    # Bad documents hold one bad stretch, at a random place.
    bad = lambda: good() + " " + " ".join(w.upper() + "!!" for w in good().split()) + " " + good()
    texts, labels = [f() for _ in range(150) for f in (good, bad)], np.array([1.0, 0.0] * 150)
    bags = [quality.passages(t) for t in texts]
    model = quality.AttentionModel.fit(bags[:200], labels[:200])
    assert np.mean((model.scores(bags[200:]) >= 0.5) == labels[200:]) > 0.95
    assert 0 <= model.scores([quality.passages(None)])[0] <= 1
    assert quality.AttentionModel.fit([], np.zeros(0)).scores([quality.passages("a")])[0] == pytest.approx(0.5, abs=0.3)


def test_codec_equals_the_library():
    import sentencepiece

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    library, codec, rng = sentencepiece.SentencePieceProcessor(model_proto=model), Codec(model), np.random.default_rng(1)
    parts = [" ", "  ", "a", "the", "▁", "\n", "é", "中", "😀", "!", "=", "\x00", "ing", "12", "x" * 50]
    for _ in range(3000):
        text = "".join(rng.choice(parts, rng.integers(0, 12)))
        ids = np.frombuffer(codec.encode(text), np.int32).tolist()
        assert ids == library.encode(text, add_eos=True) and codec.decode(ids) == library.decode(ids)
        ids = rng.choice([0, 1, 2, 229, 187, 133, 259, 5000, 28705], rng.integers(0, 6)).tolist()
        assert codec.decode(ids) == library.decode(ids)


def test_likeness_of_a_short_set_inside_a_long_one(spark):
    sets = spark.range(1).select(F.array(F.lit(7)).alias("a"), F.sequence(F.lit(1), F.lit(20)).alias("b"), F.array().cast("array<int>").alias("none"))
    got = sets.select(spotsigs.likeness(F.col("a"), F.col("b")), spotsigs.likeness(F.col("b"), F.col("a")), spotsigs.likeness(F.col("a"), F.col("none"))).first()
    assert tuple(got) == (0.05, 0.05, 0.0)


def test_mix_leaves_texts_where_they_are(spark):
    """Only the plan's few rows travel; documents are neither shuffled nor sorted."""
    shared_root(spark)
    docs = documents(spark, TEXTS)
    sizes = docs.select(F.col("doc_id").alias("id"), "source", mixing.word_count(F.col("text")).alias("size"))
    plan = mixing.apply_mix(docs, mixing.plan_mix(sizes))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan and "SortMergeJoin" not in plan
