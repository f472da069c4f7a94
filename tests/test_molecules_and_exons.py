"""Duplicates, exon inclusion and ribosomal reads against versions that look at every row, base or read."""

import re
from collections import Counter, defaultdict

import pytest

import brute
from conftest import data_dir
from loomseq.operators import duplicates, ribosomal, splicing
from loomseq.plans import downstream, reads
from loomseq.sources.annotation import transcripts
from loomseq.tables import table

ALIGNMENT = ("chunk string, qname string, flag int, rname string, pos long, mapq int, cigar string, rnext string, pnext long, "
             "tlen long, tags string")


@pytest.fixture(scope="module")
def folder():
    return data_dir("odd")


def alignment(qname, flag, pos, cigar, mapq=60, rname="chr1", chunk="S_part0.fastq.gz", tags="NH:i:1"):
    return (chunk, qname, flag, rname, pos, mapq, cigar, "=", 0, 0, tags)


# ----------------------------------------------------------------- duplicates

def end_of(r):
    ops = [(int(n), op) for n, op in re.findall(r"(\d+)([MIDNSHP=X])", r.cigar)]

    def clip(order):
        total = 0
        for n, op in order:
            if op not in "SH":
                break
            total += n
        return total

    if r.flag & 16:
        return r.rname, "-", r.pos + sum(n for n, op in ops if op in "MDN=X") - 1 + clip(reversed(ops))
    return r.rname, "+", r.pos - clip(ops)


def plain_duplicates(alignments):
    ends, best = defaultdict(set), defaultdict(int)
    for r in alignments.drop_duplicates().itertuples(index=False):
        if not r.flag & (4 | 256 | 2048):
            key = brute.sample_of(r.chunk), r.qname
            ends[key].add(end_of(r))
            best[key] = max(best[key], r.mapq)
    groups = defaultdict(list)
    for (sample, qname), found in ends.items():
        groups[sample, frozenset(found)].append((-best[sample, qname], qname))
    return {(sample, qname): (len(group), (worse, qname) != min(group))
            for (sample, _), group in groups.items() for worse, qname in group}


def test_duplicates_equal_plain_version(spark, folder):
    rows = downstream.mark_duplicate_fragments(spark, folder).collect()
    got = {(r.sample, r.qname): (r.copies, r.duplicate) for r in rows}
    assert len(got) == len(rows)
    assert got == plain_duplicates(table(spark, folder, "alignments").toPandas())


def test_clipped_copies_and_their_flags(spark):
    al = spark.createDataFrame([
        alignment("a", 0, 105, "5S45M", 10), alignment("b", 0, 100, "50M", 20), alignment("c", 0, 103, "1H2S47M", 20),
        alignment("b", 256, 900, "50M"), alignment("c", 256, 700, "50M"), alignment("c", 256, 700, "50M"),
        alignment("d", 16, 51, "40M10D10M2S3H"), alignment("e", 16, 51, "65M"), alignment("f", 16 | 1024, 100, "50M"),
        alignment("a", 0, 100, "50M", chunk="T_part0.fastq.gz"), alignment("u", 4, 0, "*", rname="*"),
    ], ALIGNMENT)
    found = duplicates.find_duplicates(duplicates.fragment_ends(al))
    assert {(r.sample, r.qname): (r.copies, r.duplicate) for r in found.collect()} == {
        ("S", "a"): (3, True), ("S", "b"): (3, False), ("S", "c"): (3, True), ("S", "d"): (2, False), ("S", "e"): (2, True),
        ("S", "f"): (1, False), ("T", "a"): (1, False)}
    flagged = duplicates.flag_duplicates(al, found)
    assert flagged.columns == al.columns
    assert Counter((r.chunk[0], r.qname) for r in flagged.filter("flag & 1024 != 0").collect()) == {("S", "a"): 1, ("S", "c"): 3, ("S", "e"): 1}
    assert flagged.count() == al.count()
    assert duplicates.find_duplicates(duplicates.fragment_ends(al.limit(0))).count() == 0


# ----------------------------------------------------------------- exon inclusion

def plain_inclusion(alignments, models):
    crossing, samples = Counter(), set()
    for r in alignments.drop_duplicates().itertuples(index=False):
        nh = re.search(r"(?:^|\t)NH:i:(\d+)", r.tags or "")
        if r.flag & (4 | 2048) or r.cigar == "*" or (nh and nh[1] != "1"):
            continue
        at, sample = r.pos, brute.sample_of(r.chunk)
        for n, op in re.findall(r"(\d+)([MIDNSHP=X])", r.cigar):
            if op == "N":
                crossing[sample, r.rname, at, at + int(n) - 1] += 1
                samples.add(sample)
            at += int(n) if op in "MDN=X" else 0
    events = {}
    for r in models.itertuples(index=False):
        exons = list(zip(*([int(x) for x in text.split(",") if x] for text in (r.exon_starts, r.exon_ends))))
        for (_, a), (b, c), (d, _) in zip(exons, exons[1:], exons[2:]):
            key = r.chrom, a + 1, b + 1, c, d
            events[key] = min(events.get(key, r.gene_name), r.gene_name)
    out = {}
    for (contig, a, b, c, d), gene in events.items():
        if any(crossing[s, contig, a, d] for s in samples):
            for s in samples:
                left, right, skip = (crossing[s, contig, *i] for i in ((a, b - 1), (c + 1, d), (a, d)))
                if left + right + skip:
                    m = (left + right) / 2
                    out[s, contig, a, b, c, d, gene] = left, right, skip, m / (m + skip)
    return out


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_exon_inclusion_equals_plain_version(spark, name):
    import pandas as pd

    d = data_dir(name)
    rows = downstream.exon_inclusion_levels(spark, d).collect()
    got = {tuple(r)[:7]: tuple(r)[7:] for r in rows}
    both = pd.concat([table(spark, d, t).toPandas() for t in ("alignments", "second_pass_alignments")])
    want = plain_inclusion(both, table(spark, d, "refflat").toPandas())
    assert len(got) == len(rows) and want and got == want


def test_inclusion_of_a_skipped_exon(spark):
    refflat = spark.createDataFrame([("G", "t", "chr1", "+", 0, 500, 0, 0, 3, "0,200,400,", "100,300,500,")],
                                    table_schema := "gene_name string, tx_name string, chrom string, strand string, tx_start long, tx_end long, "
                                    "cds_start long, cds_end long, exon_count int, exon_starts string, exon_ends string")
    rows = ([alignment(f"l{i}", 0, 91, "10M100N10M") for i in range(5)] + [alignment(f"r{i}", 0, 291, "10M100N10M") for i in range(3)]
            + [alignment("s", 0, 91, "10M300N10M"), alignment("m", 0, 91, "10M300N10M", tags="NH:i:2")])
    (row,) = splicing.exon_inclusion(spark.createDataFrame(rows, ALIGNMENT), transcripts(refflat)).collect()
    assert tuple(row) == ("S", "chr1", 101, 201, 300, 400, "G", 5, 3, 1, 0.8)
    assert splicing.exon_inclusion(spark.createDataFrame(rows[:8], ALIGNMENT), transcripts(refflat)).count() == 0
    assert splicing.exon_inclusion(spark.createDataFrame(rows, ALIGNMENT), transcripts(spark.createDataFrame([], table_schema))).count() == 0


# ----------------------------------------------------------------- ribosomal reads

def flipped(seq):
    return seq[::-1].translate(str.maketrans("ACGT", "TGCA"))


def plain_ribosomal(fragments, intervals, tiles, k=31):
    genome = defaultdict(dict)
    for r in tiles.itertuples(index=False):
        genome[r.contig].update(enumerate(r.seq.upper(), r.start_pos))
    known = set()
    for r in intervals.itertuples(index=False):
        text = "".join(genome[r.contig].get(p, ".") for p in range(r.start_pos, r.end_pos + 1))
        known |= {s[i:i + k] for s in (text, flipped(text)) for i in range(len(s) - k + 1)}
    known = {s for s in known if set(s) <= set("ACGT")}
    return {(f.sample, f.ordinal): any(m and m.seq and any(m.seq.upper()[i:i + k] in known for i in range(len(m.seq) - k + 1))
                                       for m in (f.r1, f.r2)) for f in fragments}


def test_every_place_of_a_shared_stretch_is_found(spark):
    import random

    draw = random.Random(5)
    genome = "".join(draw.choices("ACGT", k=200))
    tiles = spark.createDataFrame([("c", 1 + i, genome[i:i + 20]) for i in range(0, 200, 20)], "contig string, start_pos long, seq string")
    intervals = spark.createDataFrame([("c", 50, 130), ("c", 50, 130), ("c", 190, 260), ("missing", 1, 90)], "contig string, start long, end long")
    inside, outside = genome[60:91], genome[130:180]
    seqs = {f"in{i}": "T" * i + inside.lower() + "G" * 7 for i in range(40)} | {
        "flipped": flipped(inside), "short": inside[:30], "outside": outside, "broken": inside[:15] + "N" + inside[16:], "empty": "", "none": None}
    mates = [(name, 0, ("h", seq, "+", ""), None) for name, seq in seqs.items()] + [("mate2", 0, ("h", outside, "+", ""), ("h", inside, "+", ""))]
    mate = "struct<header:string,seq:string,plus:string,qual:string>"
    fragments = spark.createDataFrame(mates, f"sample string, ordinal long, r1 {mate}, r2 {mate}")
    marked = ribosomal.mark_ribosomal(fragments, ribosomal.ribosomal_stretches(intervals, tiles))
    assert {r["sample"] for r in marked.filter("ribosomal").collect()} == {f"in{i}" for i in range(40)} | {"flipped", "mate2"}
    assert marked.count() == len(mates)
