"""Counter and pairing metrics, typed alignments, survivors and the joined result table, by value."""

import re
from collections import Counter

import pytest

import brute
from conftest import data_dir
from loomseq.operators import qc
from loomseq.plans import quantify, reads
from loomseq.tables import table

ALIGNMENT = ("chunk string, qname string, flag int, rname string, pos long, mapq int, cigar string, rnext string, pnext long, "
             "tlen long, tags string")


@pytest.fixture(scope="module")
def folder():
    return data_dir("odd")


@pytest.fixture(scope="module")
def alignments(spark, folder):
    return table(spark, folder, "alignments").toPandas().drop_duplicates()


def test_overlap_mode_metrics(spark, folder, alignments):
    exons = brute.exons(table(spark, folder, "annotations").toPandas())
    want = Counter({(brute.sample_of(c), name): 0 for c in alignments["chunk"].unique() for name in qc.OVERLAP_MODE_METRICS})
    # Fragments are made of primary rows; a read with other rows alone is none.
    primary = alignments[alignments["flag"] & (256 | 2048) == 0]
    for (sample, _), rows in primary.assign(sample=primary["chunk"].map(brute.sample_of)).groupby(["sample", "qname"]):
        mapped = [r for r in rows.itertuples(index=False) if not r.flag & 4 and r.cigar != "*" and r.rname != "*"]
        genes = set()
        for r in mapped:
            strand = "-" if bool(r.flag & 16) != bool(r.flag & 128) else "+"
            near = exons[(exons["contig"] == r.rname) & (exons["strand"] == strand)]
            for a, b in brute.blocks(r.pos, r.cigar, "M=X"):
                genes |= set(near["gene"][(near["start_pos"] <= b) & (near["end_pos"] >= a)])
        found = ("not_aligned" if not mapped else
                 "alignment_not_unique" if any(brute.nh_of(r.tags) > 1 for r in mapped) else
                 "too_low_aQual" if any(r.mapq < 10 for r in mapped) else
                 "no_feature" if not genes else "ambiguous" if len(genes) > 1 else None)
        if found:
            want[sample, found] += 1
    rows = quantify.overlap_mode_qc(spark, folder).collect()
    assert {(r["sample"], r.metric.removeprefix("QC_HTSeq_")): r.value for r in rows} == dict(want)
    assert len(rows) == len(want) and len({name for (_, name), n in want.items() if n}) >= 4


def test_typed_alignments(spark, folder, alignments):
    def length(cigar, kinds):
        return None if cigar == "*" else sum(int(n) for n, op in re.findall(r"(\d+)([MIDNSHP=X])", cigar) if op in kinds)

    want = Counter()
    for r in alignments.itertuples(index=False):
        span = length(r.cigar, "MDN=X")
        want[brute.sample_of(r.chunk), r.qname, r.flag, None if r.rname == "*" else r.rname, r.pos, r.mapq, r.cigar,
             brute.nh_of(r.tags), length(r.cigar, "MIS=X"), None if span is None else r.pos + span - 1] += 1
    assert Counter(tuple(r) for r in quantify.parse_sam_alignments(spark, folder).collect()) == want


def test_joined_results_keep_every_row(spark, folder):
    parts = [("count", quantify.count_reads_per_gene(spark, folder))] + [
        ("qc", job(spark, folder)) for job in (quantify.assignment_qc, quantify.mapping_qc, quantify.base_region_qc)]
    want = Counter((r[0], kind, r[1], r[2]) for kind, rows in parts for r in rows.collect())
    got = Counter(tuple(r) for r in quantify.combine_results(spark, folder).collect())
    assert got == want and max(got.values()) == 1


def test_pairs_and_mates(spark):
    def row(name, flag, nh=1):
        return ("S_part0.fastq.gz", name, flag, "chr1", 100, 60, "*" if flag & 4 else "50M", "=", 0, 0, f"NH:i:{nh}")

    rows = [row("once", 67), row("once", 131), row("often", 67, 2), row("often", 131, 2), row("often", 67 | 256, 2),
            row("apart", 65), row("apart", 129), row("half", 73), row("half", 133), row("single", 0, 3), row("lost", 4)]
    found = {r.metric: r.value for r in qc.pairing_qc(spark.createDataFrame(rows, ALIGNMENT)).collect()}
    assert {short: found[name] for name, short in qc.PAIRING_METRICS.items()} == {
        short: n for short, n in dict(reads=6, paired=4, conc0=2, conc1=1, conc_many=1, disc1=1, pairs_none=1, mates=2,
                                      mates0=2, mates1=1, mates_many=1, unpaired=2).items() if short in qc.PAIRING_METRICS.values()}


def test_survivors(spark, folder):
    def status(f):
        first, second = (bool(m and m.seq is not None and len(m.seq) >= 36) for m in (f.r1, f.r2))
        if not f.paired:
            return "single" if first else "dropped"
        return {(True, True): "paired", (True, False): "orphan_r1", (False, True): "orphan_r2"}.get((first, second), "dropped")

    want = {(f["sample"], f.ordinal): status(f) for f in reads.fragments(spark, folder).collect()}
    rows = reads.split_survivor_pairs(spark, folder).collect()
    assert {(r["sample"], r.ordinal): r.status for r in rows} == want and len(rows) == len(want)
