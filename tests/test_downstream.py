"""Isoform estimates, coverage and single-cell steps against versions that look at every base, gene or cell."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

import brute
from conftest import data_dir
from loomseq import session
from loomseq.operators import cells, coverage, transcripts
from loomseq.plans import downstream, quantify
from loomseq.sinks.text import write_sorted_files
from loomseq.tables import table

ALIGNMENT = ("chunk string, qname string, flag int, rname string, pos long, mapq int, cigar string, rnext string, pnext long, "
             "tlen long, tags string")


@pytest.fixture(scope="module")
def folder():
    return data_dir("odd")


def pandas(spark, folder, name):
    return table(spark, folder, name).toPandas()


def primary(alignments):
    al = alignments.drop_duplicates()
    al = al[((al["flag"] & (4 | 256 | 2048)) == 0) & (al["cigar"] != "*")]
    return al.assign(sample=al["chunk"].map(brute.sample_of))


def models(refflat):
    """(tx, contig, strand, exons) -> gene names."""
    found = defaultdict(set)
    for r in refflat.drop_duplicates().itertuples(index=False):
        starts, ends = ([int(x) for x in text.split(",") if x] for text in (r.exon_starts, r.exon_ends))
        found[r.tx_name, r.chrom, r.strand, tuple((s + 1, e) for s, e in zip(starts, ends))].add(r.gene_name)
    return found


# ----------------------------------------------------------------- transcripts

def fits(blocks, exons):
    inside = all(any(s <= a and b <= e for s, e in exons) for a, b in blocks)
    gaps = {(e + 1, s - 1) for (_, e), (s, _) in zip(exons, exons[1:])}
    return inside and all((a[1] + 1, b[0] - 1) in gaps for a, b in zip(blocks, blocks[1:]))


def isoform_counts(alignments, refflat, rounds):
    al, every, merged = primary(alignments), models(refflat), defaultdict(Counter)
    for (sample, _), rows in al[al["rname"] != "*"].groupby(["sample", "qname"]):
        if max(map(brute.nh_of, rows["tags"])) == 1:
            mates = [(r.rname, brute.blocks(r.pos, r.cigar)) for r in rows.itertuples(index=False)]
            merged[sample][tuple(t for t in every if all(c == t[1] and fits(b, t[3]) for c, b in mates))] += 1
    out = {}
    for sample, classes in merged.items():
        classes.pop((), None)
        size = {t: sum(e - s + 1 for s, e in t[3]) for c in classes for t in c}
        count = dict.fromkeys(size, 1.0)
        for _ in range(rounds):
            new = dict.fromkeys(size, 0.0)
            for c, n in classes.items():
                total = sum(count[t] / size[t] for t in c)
                for t in c:
                    new[t] += n * count[t] / size[t] / total
            count = new
        count = {t: 0.0 if n < 1e-6 else n for t, n in count.items()}
        rate = sum(n / size[t] for t, n in count.items())
        out |= {(sample, t[0], t[1], t[3][0][0]): (size[t], n, n / size[t] / rate * 1e6) for t, n in count.items()}
    return out


def test_isoform_counts(spark, folder):
    """The same 1,000 rounds, one fragment set at a time."""
    want = isoform_counts(pandas(spark, folder, "alignments"), pandas(spark, folder, "refflat"), 1000)
    got = {(r.sample, r.tx, r.contig, r.tx_start): (r.length, r["count"], r.tpm) for r in downstream.quantify_transcripts(spark, folder).collect()}
    assert got.keys() == want.keys() and want
    for key, values in want.items():
        assert got[key] == pytest.approx(values, rel=1e-6, abs=1e-6), key


def test_rounds_cost_no_jobs(spark, sf0001):
    """All rounds run inside tasks: their number doesn't change the number of Spark jobs."""
    tracker, jobs = spark.sparkContext.statusTracker(), []
    for rounds in (1, 1, 300):
        group = f"isoforms-{len(jobs)}"
        spark.sparkContext.setJobGroup(group, "isoforms")
        transcripts.quantify_transcripts(table(spark, sf0001, "alignments"), table(spark, sf0001, "refflat"), rounds).collect()
        jobs.append(len(tracker.getJobIdsForGroup(group)))
    spark.sparkContext.setJobGroup("rest", "")
    assert jobs[1] == jobs[2]


# ----------------------------------------------------------------- coverage

def test_depth_of_every_base(spark, folder, monkeypatch):
    monkeypatch.setattr(coverage, "SWEEP_WIDTH", 64)
    depth = Counter((r.sample, r.rname, p) for r in primary(pandas(spark, folder, "alignments")).itertuples(index=False)
                    for a, b in brute.blocks(r.pos, r.cigar, "M=X") for p in range(a, b + 1))
    runs = downstream.write_coverage_tracks(spark, folder).collect()
    assert Counter({(r.sample, r.contig, p): r.depth for r in runs for p in range(r.start_pos, r.end_pos + 1)}) == depth
    ends = {(r.sample, r.contig, r.end_pos + 1): r.depth for r in runs}
    assert all(ends.get((r.sample, r.contig, r.start_pos)) != r.depth for r in runs)


def test_tracks_are_one_sorted_file_per_sample(spark):
    rows = [("a/part0.fq", f"r{i}", 0, c, p, 255, "50M", "=", 0, 0, "") for i, (c, p) in enumerate([("chr2", 7), ("chr10", 100), ("chr10", 140)] * 2)]
    runs = coverage.depth_runs(coverage.aligned_bases(spark.createDataFrame(rows + [("b c.fq", *rows[0][1:])], ALIGNMENT)))
    out = session.fresh_folder(spark, "tracks-test")
    write_sorted_files(coverage.bedgraph_lines(runs.repartition(5)), "sample", ["contig", "start_pos"], out, ".bedgraph")
    read = lambda name: [r.value for r in spark.read.text(f"{out}/{name}.bedgraph", wholetext=True).collect()]
    assert read("b c") == ["chr2\t6\t56\t1\n"]
    assert read("part0") == ["chr10\t99\t139\t2\nchr10\t139\t149\t4\nchr10\t149\t189\t2\nchr2\t6\t56\t2\n"]
    with pytest.raises(FileExistsError):
        write_sorted_files(coverage.bedgraph_lines(runs), "sample", ["contig", "start_pos"], out)


def test_coverage_along_transcripts(spark, folder):
    best = {}
    for (tx, contig, strand, exons), genes in models(pandas(spark, folder, "refflat")).items():
        size = sum(e - s + 1 for s, e in exons)
        for gene in genes:
            best[gene] = min(best.get(gene, (1,)), (-size, tx, contig, exons[0][0], strand, exons))
    offsets = defaultdict(list)
    for gene, (size, _, contig, _, strand, exons) in best.items():
        bases = [p for s, e in exons for p in range(s, e + 1)]
        if -size >= 100:
            for offset, p in enumerate(bases if strand != "-" else bases[::-1]):
                offsets[contig, p].append((gene, 100 * offset // -size))
    hits = Counter()
    for r in primary(pandas(spark, folder, "alignments")).itertuples(index=False):
        if brute.nh_of(r.tags) == 1:
            hits.update((r.sample, *x) for a, b in brute.blocks(r.pos, r.cigar, "M=X") for p in range(a, b + 1) for x in offsets[r.rname, p])
    total, want = Counter(), defaultdict(float)
    for (sample, gene, _), n in hits.items():
        total[sample, gene] += n
    genes = Counter(sample for sample, _ in total)
    for (sample, gene, b), n in hits.items():
        want[sample, b] += 100 * n / total[sample, gene] / genes[sample]
    got = {(r.sample, r.bin): (r.transcripts, r.coverage) for r in downstream.gene_body_coverage(spark, folder).collect()}
    assert got.keys() == {(s, b) for s in genes for b in range(100)}
    assert all(got[s, b] == (genes[s], pytest.approx(want[s, b], abs=1e-9)) for s, b in got)


# ----------------------------------------------------------------- cells

def gene_counts(spark, folder):
    return {(r.sample, r.gene): r["count"] for r in quantify.fill_zero_counts(spark, folder).collect()}


def expected_genes(counts, n):
    total = sum(counts)
    return sum(1 - math.comb(total - c, n) / math.comb(total, n) for c in counts)


def test_saturation_is_the_exact_expectation(spark, folder):
    by_sample = defaultdict(list)
    for (sample, _), n in gene_counts(spark, folder).items():
        by_sample[sample].append(n)
    got = {(r.sample, r.percent): (r.fragments, r.expected_genes) for r in downstream.sequencing_saturation(spark, folder).collect()}
    assert len(got) == 10 * len(by_sample)
    for (sample, percent), (n, expected) in got.items():
        total = sum(by_sample[sample])
        assert n == total * percent // 100
        assert expected == pytest.approx(expected_genes(by_sample[sample], n) if total else 0, abs=1e-9)


@pytest.mark.parametrize("counts", [[1, 3], [1], [70, 1, 1], [2_000, 500, 60, 21, 20, 1], [30_000, 1, 90], [100] * 50])
def test_saturation_of_uneven_counts(spark, counts):
    rows = spark.createDataFrame([("s", f"g{i}", n) for i, n in enumerate(counts)] + [("s", "none", 0)], "sample string, gene string, count long")
    for r in cells.sequencing_saturation(rows, rows).collect():
        assert r.expected_genes == pytest.approx(expected_genes(counts, r.fragments), abs=1e-9), r


def test_saturation_of_a_huge_sample(spark):
    """Binomials of billions: a gene with few of them is missed with the chance of independent draws."""
    rows = spark.createDataFrame([("s", "a", 3), ("s", "b", 4 * 10**9)], "sample string, gene string, count long")
    for r in cells.sequencing_saturation(rows, rows).collect():
        assert r.expected_genes == pytest.approx(2 - (1 - r.percent / 100) ** 3, abs=1e-8), r


def test_cells_and_genes_that_stay(spark, folder):
    check_filter(spark, gene_counts(spark, folder), downstream.filter_cells_and_genes(spark, folder))


def check_filter(spark, counts, result):
    names = sorted({s for s, _ in counts})
    total, genes, mito = (np.array([f([(g, n) for (s, g), n in counts.items() if s == name]) for name in names], float) for f in (
        lambda x: sum(n for _, n in x), lambda x: sum(n > 0 for _, n in x), lambda x: sum(n for g, n in x if g.upper().startswith("MT-"))))
    far = lambda v: 3 * 1.4826 * np.median(np.abs(v - np.median(v)))
    t, g, m = np.log10(total + 1), np.log10(genes + 1), np.divide(mito, total, out=np.zeros(len(names)), where=total > 0)
    bad = (t < np.median(t) - far(t)) | (g < np.median(g) - far(g)) | (m > np.median(m) + far(m))
    kept = {n for n, b in zip(names, bad) if not b}
    seen = {gene for (s, gene), n in counts.items() if s in kept and n}
    assert {(r.sample, r.gene): r["count"] for r in result.collect()} == {k: n for k, n in counts.items() if k[0] in kept and k[1] in seen}
    return set(names) - kept


def test_poor_cells_go_with_their_reasons(spark):
    rows = [(f"c{i}", f"g{k}", 5 + (i * k) % 4) for i in range(9) for k in range(20)] + [(f"c{i}", "mt-x", 1 + i % 2) for i in range(9)]
    rows += [("poor", "g1", 1), ("poor", "only", 1), ("dying", "Mt-x", 900), *[("dying", f"g{k}", 5) for k in range(20)], ("empty", "g1", 0)]
    counts = spark.createDataFrame(rows, "sample string, gene string, count long")
    report = cells.cell_report(counts, counts)
    full = {(s, g): 0 for s in {r[0] for r in rows} for g in {r[1] for r in rows}} | {r[:2]: r[2] for r in rows}
    assert check_filter(spark, full, cells.keep_cells(counts, report)) == {"poor", "dying", "empty"}
    reasons = {r.sample: r.reasons for r in report.collect()}
    assert reasons["poor"] == reasons["empty"] == ["few fragments", "few genes"] and reasons["dying"] == ["many mitochondrial fragments"]
    assert not any(reasons[f"c{i}"] for i in range(9))


def check_components(counts, rows):
    """``rows`` against a singular value decomposition of the whole matrix."""
    totals = Counter()
    for (s, _), n in counts.items():
        totals[s] += n
    names, genes = sorted(s for s in totals if totals[s]), sorted({g for _, g in counts})
    x = np.array([[math.log1p(counts.get((s, g), 0) / totals[s] * 1e6) for g in genes] for s in names])
    u, size, _ = np.linalg.svd(x - x.mean(axis=0), full_matrices=False)
    share = size**2 / (size**2).sum()
    want = {}
    for k in range(min(10, int((share > 1e-9).sum()))):
        score = u[:, k] * size[k]
        score *= np.sign(score[np.abs(score) > 1e-6 * np.abs(score).max()][0])
        want |= {(s, k + 1): (v, share[k]) for s, v in zip(names, score)}
    got = {(r.sample, r.component): (r.score, r.variance_share) for r in rows}
    assert got.keys() == want.keys() and want
    assert all(got[k] == pytest.approx(want[k], rel=1e-6, abs=1e-6) for k in want)


def test_components_of_the_samples(spark, folder):
    check_components(gene_counts(spark, folder), downstream.project_cells_to_components(spark, folder).collect())


def test_components_from_several_tiles(spark):
    pick = np.random.default_rng(1)
    counts = {(f"c{i}", f"g{k}"): int(n) for i in range(23) for k, n in enumerate(pick.poisson(pick.gamma(0.5, 4, 90)))} | {("none", "g0"): 0}
    rows = spark.createDataFrame([(*k, n) for k, n in counts.items()], "sample string, gene string, count long")
    check_components(counts, cells.principal_components(rows, tile=7).collect())
    assert cells.principal_components(rows.filter("sample = 'c1'")).count() == 0
