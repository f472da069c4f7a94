"""URL rules, WARC archives and vector search, on small rows made up for the tests."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from loomseq.llm import url_filter, vector_tree, warc
from loomseq.session import fresh_folder, shared_root


def test_longest_rule_wins(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("a.com", "/x/", "block"), ("b.a.com", "/x/", "allow"), (None, None, None)], "host string, path string, verdict string")
    urls = {"http://A.com/x/1?q": ("a.com", "/x/1", "a.com/x/", "block"), "http://b.a.com/x/": ("b.a.com", "/x/", "b.a.com/x/", "allow"),
            "http://c.com": ("c.com", "", None, "allow"), "http://ba.com/x/": ("ba.com", "/x/", "com/", "allow"),
            "a.com/x/": ("", "", None, "allow"), None: ("", "", None, "allow"), "x://a.com/X/#/x/": ("a.com", "/X/", "com/", "allow")}
    pages = spark.createDataFrame([(u, "extra") for u in [*urls, None]], "url string, rule string")
    got = url_filter.judge_urls(pages, rules).collect()
    assert len(got) == 8 and all((r.host, r.path, r.rule, r.verdict) == urls[r.url] for r in got)
    assert {r.verdict for r in url_filter.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_archives_return_every_payload(spark):
    shared_root(spark)
    long = ("é" * 999 + "\r\n") * 3
    pages = {1: long, 2: "WARC/1.1\r\nx\r\n\r\nWARC/1.1\r\n" + "y" * 5000 + "\r\n\r\nWARC/1.1\r\n", 3: None, 4: long, 5: "\r\n\r\n", 6: "short", 7: "short"}
    folder = fresh_folder(spark, "warc-test")
    warc.write_warc(spark.createDataFrame([(i, "http://a/ b\n", h) for i, h in pages.items()], "page_id long, url string, html string"), folder, chunk_bytes=700)
    got = {r.id: r for r in warc.read_records(spark, folder).collect()}
    assert got.keys() == pages.keys()
    for i, html in pages.items():
        data = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("revisit", 4) if i == 1 else ("response", None))
    assert warc.read_chunks(spark, folder).filter("segmented").groupBy("id").count().count() == 2


def test_pages_that_share_an_id_stay_apart(spark):
    shared_root(spark)
    texts = [(1, "a" * 2000), (1, "b" * 3000), (None, "c" * 2500), (None, "d" * 2600), (2, "e" * 1500), (2, "e" * 1500), (0, "e" * 1500)]
    folder = fresh_folder(spark, "warc-test")
    warc.write_warc(spark.createDataFrame([(i, None, h) for i, h in texts], "page_id long, url string, html string"), folder, chunk_bytes=700)
    got = warc.read_records(spark, folder).collect()
    key = lambda x: (x[0] or -1, x[1])
    assert sorted([(r.id, r.payload_digest) for r in got], key=key) == sorted([(i, hashlib.sha1(h.encode()).hexdigest()) for i, h in texts], key=key)
    assert sorted((r.id, r.refers_to) for r in got if r.record_type == "revisit") == [(0, 2), (2, 2)]


def test_search_recall_and_odd_vectors(spark):
    shared_root(spark)
    x = np.random.default_rng(2).normal(size=(1500, 16))
    x[200:300] = x[200]  # one common vector: ties go to the smaller id
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] + [1.0] * 15), (5003, [None] + [1.0] * 15), (5004, [])]
    rows = spark.createDataFrame([*[(i, v.tolist()) for i, v in enumerate(x)], *odd], "vec_id long, embedding array<double>")
    got = vector_tree.search(rows, F.col("vec_id") % 50 == 0, k=10).toPandas()
    hits = 0
    for q, found in got.groupby("query_id"):
        score = np.einsum("id,jd->ij", x[q:q + 1], x)[0]
        score[q] = -np.inf
        hits += len({*np.lexsort((np.arange(1500), -score))[:10]} & {*found.id})
        assert np.allclose(found.score, score[found.id]) and sorted(found["rank"]) == list(range(1, 11))
    assert got.query_id.nunique() == 30 and hits / 300 >= 0.9
    assert got[got.query_id == 200].sort_values("rank").id.tolist() == [*range(201, 211)]
    assert vector_tree.search(rows.limit(0), F.lit(True)).count() == 0
    assert vector_tree.search(rows.filter("vec_id < 4"), F.lit(True)).count() == 12


def test_repeated_query_asks_once(spark):
    shared_root(spark)
    x = np.random.default_rng(3).normal(size=(30, 4)).tolist()
    rows = spark.createDataFrame([*enumerate(x), (0, x[0])], "vec_id long, embedding array<double>")
    got = vector_tree.search(rows, F.col("vec_id") == 0, k=5).collect()
    assert len({r.id for r in got}) == 5 and sorted(r["rank"] for r in got) == [1, 2, 3, 4, 5]


def test_one_vector_of_another_length_does_not_drop_the_rest(spark):
    shared_root(spark)
    ids = [r.id for r in spark.range(30).orderBy(F.xxhash64("id")).collect()]
    rows = spark.createDataFrame([(i, [1.0 + i] * (3 if i == ids[0] else 4)) for i in ids], "vec_id long, embedding array<double>")
    got = vector_tree.search(rows, F.lit(True), k=5).collect()
    assert {r.query_id for r in got} == {*ids[1:]} and len(got) == 29 * 5
