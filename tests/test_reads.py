"""Trimming, validation, pairing and read statistics against plain Python."""

import re

import pytest
from pyspark.sql import functions as F
from loomseq.plans import reads
from loomseq.tables import table


def q(c):
    return ord(c) - 33


def lead_py(s, ql, t=3):
    i = 0
    while i < len(ql) and q(ql[i]) < t:
        i += 1
    return s[i:], ql[i:]


def trail_py(s, ql, t=3):
    j = len(ql)
    while j > 0 and q(ql[j - 1]) < t:
        j -= 1
    return s[:j], ql[:j]


def window_py(s, ql, size=4, t=15):
    p = [q(c) for c in ql]
    if len(p) < size:
        return s, ql
    for i in range(len(p) - size + 1):
        if sum(p[i:i + size]) / size < t:
            return s[:i], ql[:i]
    return s, ql


def running_py(s, ql, t=20):
    p = [q(c) for c in ql]
    acc, best, cut = 0, 0, None
    for i in range(len(p) - 1, -1, -1):
        acc += t - p[i]
        if acc < 0:
            break
        if acc > best:
            best, cut = acc, i
    return (s[:cut], ql[:cut]) if best > 0 else (s, ql)


@pytest.fixture(scope="module")
def records(spark, sf001):
    return table(spark, sf001, "fastq_records").dropDuplicates(["file_name", "record_no"]).toPandas()


@pytest.mark.parametrize("job,fn", [
    (reads.trim_leading_low_quality, lead_py),
    (reads.trim_trailing_low_quality, trail_py),
    (reads.trim_sliding_window, window_py),
    (reads.trim_quality_3p_running_sum, running_py),
    (reads.trim_fixed_prefix, lambda s, ql: (s[10:], ql[10:])),
])
def test_trims_match_python(spark, sf001, records, job, fn):
    got = {(r.file_name, r.record_no): (r.seq, r.qual, r.len) for r in job(spark, sf001).collect()}
    ok = records[records["qual"].notna() & (records["qual"].str.len() == records["seq"].str.len())]
    assert len(got) == len(ok)
    for r in ok.itertuples(index=False):
        s, ql = fn(r.seq, r.qual)
        assert got[(r.file_name, r.record_no)] == (s, ql, len(s))


def test_statistics_match_python(spark, sf001, records):
    hist = {(r.file_name, r.len): r.records for r in reads.read_length_histogram(spark, sf001).collect()}
    want = records.assign(len=records["seq"].str.len()).groupby(["file_name", "len"]).size().to_dict()
    assert hist == want
    dup = {r.file_name: (r.records, r.distinct_seqs) for r in reads.duplicate_read_rate(spark, sf001).collect()}
    for f, g in records.groupby("file_name"):
        assert dup[f] == (len(g), g["seq"].nunique())
    est = {r.file_name: r.distinct_est for r in reads.approx_distinct_reads_per_file(spark, sf001).collect()}
    for f, (n, distinct) in dup.items():
        assert abs(est[f] - distinct) <= 0.02 * distinct
    gc = {r.file_name: r.gc for r in reads.gc_content_per_file(spark, sf001).collect()}
    for f, g in records.groupby("file_name"):
        s = "".join(g["seq"]).upper()
        acgt = sum(s.count(b) for b in "ACGT")
        assert abs(gc[f] - (s.count("G") + s.count("C")) / acgt) < 1e-12


def test_prefix_shares(spark, sf001, records):
    got = {(r.file_name, r.prefix): r.share_est for r in reads.approx_overrepresented_prefixes(spark, sf001).collect()}
    long_enough = records[records["seq"].str.len() >= 20]
    for f, g in long_enough.groupby("file_name"):
        shares = g["seq"].str[:20].value_counts() / len(g)
        for prefix, share in shares.items():
            if share >= 0.002:
                assert abs(got[(f, prefix)] - share) <= 0.1 * share
        for (ff, prefix), share in got.items():
            if ff == f:
                assert shares.get(prefix, 0) >= 0.0005


def test_pairing(spark):
    # Made-up records: mate-1 ids a, b, b, c and mate-2 ids c, b, d.
    rows = [("R_1.fq.gz", 0, "@a/1"), ("R_1.fq.gz", 1, "@b/1"), ("R_1.fq.gz", 2, "@b/1"), ("R_1.fq.gz", 3, "@c/1"),
            ("R_2.fq.gz", 0, "@c/2"), ("R_2.fq.gz", 1, "@b/2"), ("R_2.fq.gz", 2, "@d/2")]
    df = spark.createDataFrame([(f, n, h, "A", "+", "I") for f, n, h in rows],
                               "file_name string, record_no long, header string, seq string, plus string, qual string")
    from loomseq.sources.fastq import pair_by_id, pair_by_position

    pairs, orphans = pair_by_id(df)
    assert sorted((r.read_id, r.r2_record_no, r.r1_record_no) for r in pairs.collect()) == [("b", 1, 2), ("c", 0, 3)]
    assert sorted(r.read_id for r in orphans.collect()) == ["a", "d"]
    pos = {r.record_no: (r.mate2_found, r.ids_match) for r in pair_by_position(df).collect()}
    assert pos == {0: (True, False), 1: (True, True), 2: (True, False), 3: (False, None)}


def test_fragments_and_manifest(spark, sf001):
    frags = reads.load_fastq_pairs(spark, sf001)
    n = frags.count()
    assert n == frags.select("sample", "ordinal").distinct().count()
    lines = table(spark, sf001, "manifest_lines").toPandas()
    names = set()
    for ln in lines["line"]:
        parts = re.split(r"\s+", ln.strip())
        if parts and parts[0]:
            names.add(parts[0])
    recs = table(spark, sf001, "fastq_records").filter(F.col("file_name").isin(*names)).select(
        "file_name", "record_no").distinct().count()
    assert n == recs


def test_survival_counts_add_up(spark, sf001):
    for r in reads.trim_survival_report(spark, sf001).collect():
        assert r.both + r.r1_only + r.r2_only + r.none == r.fragments
