"""Counter options, ribosomal intervals, novel junctions, finished reports and input checks, each against a plain version."""

import re
from collections import Counter, defaultdict

import pytest

import brute
from conftest import data_dir
from loomseq import session
from loomseq.operators import inputs, qc
from loomseq.plans import analysis, quantify, reads
from loomseq.sources.annotation import gtf_exons
from loomseq.tables import table


@pytest.fixture(scope="module")
def folder():
    return data_dir("odd")


def pandas(spark, folder, name):
    return table(spark, folder, name).toPandas()


def long_rows(df):
    rows = df.collect()
    found = {(r.sample, r.kind, r.name): r.value for r in rows}
    assert len(found) == len(rows)
    return found


# ----------------------------------------------------------------- counter options

def counted(alignments, annotations, options):
    """Rows of kind count and the counter's QC, fragment by fragment."""
    genes = defaultdict(set)
    for r in annotations[annotations["feature"] == options.feature_type].itertuples(index=False):
        named = re.search(r'(?:^|;)\s*' + options.attribute + r'\s+"([^"]*)"', r.attributes)
        if named and named[1]:
            genes[r.contig].add((r.start_pos, r.end_pos, named[1], r.strand))
    al = alignments.drop_duplicates()
    al = al.assign(sample=al["chunk"].map(brute.sample_of))
    out = Counter({(s, "count", g): 0 for s in al["sample"].unique() for found in genes.values() for *_, g, _ in found})
    out.update({(s, "qc", f"QC_featureCount_{status}"): 0 for s in al["sample"].unique() for status in options.statuses()})
    for (sample, _), rows in al.groupby(["sample", "qname"]):
        mapped = [r for r in rows.itertuples(index=False) if not r.flag & (4 | 256 | 2048) and r.cigar != "*" and r.rname != "*"]
        mates = defaultdict(set)
        for r in mapped:
            strand = "-" if bool(r.flag & 16) != bool(r.flag & 128) else "+"
            wanted = {"none": "+-", "forward": strand, "reverse": "+" if strand == "-" else "-"}[options.strand]
            for a, b in brute.blocks(r.pos, r.cigar):
                for s, e, g, of in genes[r.rname]:
                    if a <= e and s <= b and of in wanted:
                        mates[g].add(bool(r.flag & 128))
        both = [g for g, m in mates.items() if len(m) == 2]
        one = list(mates) if len(mates) == 1 else both if len(both) == 1 else []
        hit = list(mates) if options.multi_overlap else one
        status = ("unassigned_unmapped" if not mapped else
                  "unassigned_mappingquality" if max(r.mapq for r in mapped) < options.min_mapq else
                  "unassigned_multimapping" if max(brute.nh_of(r.tags) for r in mapped) > 1 else
                  "unassigned_nofeatures" if not mates else "assigned" if hit else "unassigned_ambiguity")
        out[sample, "qc", f"QC_featureCount_{status}"] += 1
        out.update((sample, "count", g) for g in hit if status == "assigned")
    return dict(out)


@pytest.mark.parametrize("options", [
    analysis.CounterOptions(strand="forward"), analysis.CounterOptions(min_mapq=2), analysis.CounterOptions(min_mapq=255, feature_type="gene"),
    analysis.CounterOptions(multi_overlap=True, attribute="gene_type", strand_specificity="FIRST_READ_TRANSCRIPTION_STRAND")], ids=str)
def test_counter_options(spark, folder, options):
    features = gtf_exons(table(spark, folder, "annotations"), options.feature_type, options.attribute)
    got = long_rows(analysis.quantify(table(spark, folder, "alignments"), features, options=options))
    assert got == counted(pandas(spark, folder, "alignments"), pandas(spark, folder, "annotations"), options)


def test_counter_options_with_strand_metrics(spark, folder):
    options = analysis.CounterOptions("reverse", 10, True, "CDS", "gene_id", "SECOND_READ_TRANSCRIPTION_STRAND")
    al = pandas(spark, folder, "alignments")
    strand = {(s, "qc", m): n for (s, m), n in brute.strand_metrics(al, pandas(spark, folder, "refflat"), options.strand_specificity).items()}
    assert long_rows(analysis.quantify_with_counter_options(spark, folder)) == counted(al, pandas(spark, folder, "annotations"), options) | strand


# ----------------------------------------------------------------- ribosomal intervals

def test_ribosomal_bases_are_counted_apart(spark, folder):
    """Every aligned base takes the first class that applies."""
    inside = defaultdict(set)
    for r in table(spark, folder, "ribosomal_intervals").collect():
        inside["ribosomal", r.contig].update(range(r.start_pos, r.end_pos + 1))
    for r in quantify.parse_refflat(spark, folder).collect():
        inside["intronic", r.contig].update(range(r.tx_start, r.tx_end + 1))
        for s, e in zip(r.exon_starts, r.exon_ends):
            inside["utr", r.contig].update(range(s, e + 1))
            if r.coding:
                inside["coding", r.contig].update(range(max(s, r.cds_start), min(e, r.cds_end) + 1))
    al = pandas(spark, folder, "alignments").drop_duplicates()
    regions = ("ribosomal", "coding", "utr", "intronic")
    want = Counter({(brute.sample_of(c), "qc", f"QC_picard_{x}_bases"): 0 for c in al["chunk"].unique() for x in (*regions, "intergenic")})
    for r in al[((al["flag"] & (4 | 256 | 2048)) == 0) & (al["cigar"] != "*")].itertuples(index=False):
        for a, b in brute.blocks(r.pos, r.cigar, "M=X"):
            for p in range(a, b + 1):
                region = next((x for x in regions if p in inside[x, r.rname]), "intergenic")
                want[brute.sample_of(r.chunk), "qc", f"QC_picard_{region}_bases"] += 1
    got, plain = (long_rows(job(spark, folder)) for job in (analysis.quantify_with_ribosomal_intervals, analysis.quantify_with_rna_metrics))
    assert {k: got[k] for k in want} == dict(want)
    assert {k: n for k, n in got.items() if k not in want} == {k: n for k, n in plain.items() if k not in want}


def test_no_ribosomal_intervals(spark, sf0001):
    al, tx = table(spark, sf0001, "alignments"), quantify.parse_refflat(spark, sf0001)
    none = spark.createDataFrame([], "contig string, start long, end long")
    apart = {(r.sample, r.metric): r.value for r in qc.base_region_qc(al, tx, ribosomal=none).collect()}
    plain = {(r.sample, r.metric): r.value for r in qc.base_region_qc(al, tx).collect()}
    assert apart == plain | {(s, "QC_picard_ribosomal_bases"): 0 for s, _ in plain}


# ----------------------------------------------------------------- junctions

def test_novel_junctions(spark, folder):
    import pandas as pd

    al = pd.concat([pandas(spark, folder, t) for t in ("alignments", "second_pass_alignments")]).drop_duplicates()
    known = {(t["contig"], a[1] + 1, b[0] - 1) for t in brute.transcripts_py(pandas(spark, folder, "refflat")) for a, b in zip(t["exons"], t["exons"][1:])}
    starts, ends = {k[:2] for k in known}, {(k[0], k[2]) for k in known}
    unique, multi, beside = Counter(), Counter(), defaultdict(int)
    for r in al[((al["flag"] & (4 | 2048)) == 0) & (al["cigar"] != "*")].itertuples(index=False):
        blocks = brute.blocks(r.pos, r.cigar)
        for a, b in zip(blocks, blocks[1:]):
            key = (brute.sample_of(r.chunk), r.rname, a[1] + 1, b[0] - 1)
            (unique if brute.nh_of(r.tags) == 1 else multi)[key] += 1
            beside[key] = max(beside[key], min(a[1] - a[0], b[1] - b[0]) + 1)
    samples = Counter(k[1:] for k in beside)
    want = {k: (k[1:3] in starts, (k[1], k[3]) in ends, unique[k], multi[k], n, samples[k[1:]]) for k, n in beside.items() if k[1:] not in known}
    rows = quantify.splice_junction_novel(spark, folder).collect()
    assert {tuple(r)[:4]: tuple(r)[5:] for r in rows} == want and want
    both = table(spark, folder, "alignments").unionByName(table(spark, folder, "second_pass_alignments"))
    known_motifs = {tuple(r)[:4]: r.motif for r in qc.splice_junction_table(both, table(spark, folder, "genome_tiles"), quantify.parse_refflat(spark, folder)).collect()}
    assert all(known_motifs[tuple(r)[:4]] == r.motif for r in rows)


# ----------------------------------------------------------------- finished reports


# ----------------------------------------------------------------- input checks

def test_verdict_on_every_manifest_line(spark, folder):
    files = defaultdict(dict)
    checked = {(r.file_name, r.record_no): r.valid for r in reads.validate_fastq_records(spark, folder).collect()}
    for r in table(spark, folder, "fastq_records").collect():
        token = re.match(r"@?([^ \t]*)", r.header)[1]
        files[r.file_name][r.record_no] = re.sub(r"/[12]$", "", token)
    want = {}
    for r in table(spark, folder, "manifest_lines").collect():
        names = r.line.split()
        if len(names) > 2:
            want[r.line_no] = (*[None] * 7, "too_many_names")
        elif names:
            one, two = files[names[0]], files[names[1]] if len(names) == 2 else None
            apart = len(one.keys() ^ two.keys()) if two is not None else 0
            differ = sum(two.get(k, i) != i for k, i in one.items()) if two is not None else 0
            bad = sum(not checked[f, k] for f in set(names) for k in files[f])
            missing = not one or (two is not None and not two)
            want[r.line_no] = (names[0], (names + [None])[1], len(one), None if two is None else len(two), apart, differ, bad,
                               "missing_file" if missing else "unpaired" if apart else "id_mismatch" if differ else "bad_records" if bad else "ok")
    assert {r.line_no: tuple(r)[1:] for r in reads.verify_run_inputs(spark, folder).collect()} == want
    bad = [n for n, row in sorted(want.items()) if row[-1] != "ok"]
    with pytest.raises(ValueError, match=", ".join(f"{n} .{want[n][-1]}." for n in bad)):
        reads.verify_run_inputs(spark, folder, on_bad="fail")


def test_every_fault_has_its_verdict(spark):
    session.shared_root(spark)
    record = lambda f, n, header=None, seq="ACGT": (f, n, header or f"@r{n}/1", seq, "+", "IIII")
    rows = [record("a1", 0), record("a2", 0, "@r0/2"), record("b1", 0), record("b2", 1), record("c1", 0), record("c2", 0, "@other"), record("d", 0, seq="ACG"),
            record("a1", 0), record("a2", 0, "@r0/2")]
    records = spark.createDataFrame(rows, "file_name string, record_no long, header string, seq string, plus string, qual string")
    lines = ["a1\ta2", " a1 a2\r", "", "b1 b2", "c1 c2", "d", "a1 none", "x y z", "a1 a1", "d d"]
    manifest = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    got = {r.line_no: r.verdict for r in inputs.check_run_inputs(manifest, records).collect()}
    assert got == {0: "ok", 1: "ok", 3: "unpaired", 4: "id_mismatch", 5: "bad_records", 6: "missing_file", 7: "too_many_names", 8: "ok", 9: "bad_records"}
    assert inputs.stop_on_bad_inputs(inputs.check_run_inputs(manifest.filter("line_no < 3"), records)).count() == 2
