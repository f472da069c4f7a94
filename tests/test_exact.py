"""Further exact results against plain Python on the sf0.01 and odd tables."""

from collections import defaultdict

import pytest

import brute
from loomseq.plans import quantify, reads
from loomseq.tables import table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def d(request):
    from conftest import data_dir

    return data_dir(request.param)


def test_gtf_exons(spark, d):
    want = {tuple(r) for r in brute.exons(table(spark, d, "annotations").toPandas()).itertuples(index=False)}
    got = {tuple(r) for r in quantify.parse_gtf_exons(spark, d).collect()}
    assert got == want


def test_block_exon_pairs(spark, d):
    al = table(spark, d, "alignments").toPandas().drop_duplicates()
    ex = brute.exons(table(spark, d, "annotations").toPandas())
    want = defaultdict(int)
    for r in al[al["cigar"] != "*"].itertuples(index=False):
        for bs, be in brute.blocks(r.pos, r.cigar):
            for e in ex[ex["contig"] == r.rname].itertuples(index=False):
                if bs <= e.end_pos and e.start_pos <= be:
                    ov = min(be, e.end_pos) - max(bs, e.start_pos) + 1
                    want[(brute.sample_of(r.chunk), r.qname, r.flag, r.pos, r.cigar, bs, be, e.gene, e.start_pos,
                          e.end_pos, ov)] += 1
    got = defaultdict(int)
    for r in quantify.overlap_blocks_with_exons(spark, d).collect():
        got[tuple(r)] += 1
    assert got == want


def test_gene_exon_length(spark, d):
    ex = brute.exons(table(spark, d, "annotations").toPandas())
    want = {}
    for g, grp in ex.groupby("gene"):
        covered = set()
        for e in grp.itertuples(index=False):
            covered.update((e.contig, p) for p in range(e.start_pos, e.end_pos + 1))
        want[g] = (len(grp[["contig", "start_pos", "end_pos", "strand"]].drop_duplicates()), grp["contig"].nunique(),
                   len(covered))
    got = {r.gene: (r.exons, r.contigs, r.length) for r in quantify.gene_exon_length(spark, d).collect()}
    assert got == want


def test_quality_profile(spark, d):
    recs = table(spark, d, "fastq_records").toPandas().drop_duplicates(["file_name", "record_no"])
    acc = defaultdict(list)
    for r in recs.itertuples(index=False):
        if r.qual is None or len(r.qual) != len(r.seq):
            continue
        for i, c in enumerate(r.qual, start=1):
            acc[(r.file_name, i)].append(ord(c) - 33)
    got = {(r.file_name, r.position): (r.records, r.mean_q, r.min_q)
           for r in reads.per_position_quality_profile(spark, d).collect()}
    assert got.keys() == acc.keys()
    for k, v in acc.items():
        n, mean, mn = got[k]
        assert n == len(v) and mn == min(v) and abs(mean - sum(v) / len(v)) < 1e-9


def test_per_sample_summaries(spark, d):
    counts = [(r.sample, r.gene, r["count"]) for r in quantify.count_reads_per_gene(spark, d).collect()]
    al = table(spark, d, "alignments").toPandas().drop_duplicates()
    al["sample"] = al["chunk"].map(brute.sample_of)
    frags = al.groupby("sample")["qname"].nunique().to_dict()
    assigned = defaultdict(int)
    for s, _g, c in counts:
        assigned[s] += c
    lib = {r.sample: (r.fragments, r.assigned) for r in quantify.library_size_per_sample(spark, d).collect()}
    assert lib == {s: (n, assigned.get(s, 0)) for s, n in frags.items()}
    det = {r.sample: (r.genes_1, r.genes_10) for r in quantify.genes_detected_per_sample(spark, d).collect()}
    for s in frags:
        mine = [c for ss, _g, c in counts if ss == s]
        assert det[s] == (sum(c >= 1 for c in mine), sum(c >= 10 for c in mine))
    top = defaultdict(list)
    for r in quantify.top_expressed_genes_per_sample(spark, d).collect():
        top[r.sample].append((r.rank, r.gene, r["count"], r.share))
    for s in {c[0] for c in counts}:
        ranked = sorted([(g, c) for ss, g, c in counts if ss == s], key=lambda x: (-x[1], x[0].encode()))[:10]
        want = [(i + 1, g, c, c / assigned[s]) for i, (g, c) in enumerate(ranked)]
        assert sorted(top[s]) == want
    maps = {r.gene: (dict(r.counts), r.samples, r.total) for r in quantify.collect_counts_by_gene(spark, d).collect()}
    for g, (m, n, total) in maps.items():
        assert n == len(frags) and set(m) == set(frags) and total == sum(m.values())
