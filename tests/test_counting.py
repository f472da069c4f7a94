"""Counting rules against brute-force versions, on the real tables and on
the odd copy with nulls, repeated rows and repeated keys."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute
from loomseq import fs, session
from loomseq.operators import counting, matrix, qc
from loomseq.plans import analysis, quantify
from loomseq.sources.annotation import gtf_exons
from loomseq.tables import table


def _pd(spark, d, name):
    return table(spark, d, name).toPandas()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, spark):
    from conftest import data_dir

    d = data_dir(request.param)
    al = _pd(spark, d, "alignments")
    ex = brute.exons(_pd(spark, d, "annotations"))
    return d, al, ex


def test_count_reads_per_gene_matches_brute_force(spark, dataset):
    d, al, ex = dataset
    want = brute.counts(brute.assign(al, ex))
    got = {(r.sample, r.gene): r["count"] for r in quantify.count_reads_per_gene(spark, d).collect()}
    assert got == want


def test_assignment_statuses_partition_fragments(spark, dataset):
    d, al, ex = dataset
    want = brute.assign(al, ex)
    rows = quantify.assignment_qc(spark, d).collect()
    per = {}
    for r in rows:
        per.setdefault(r.sample, {})[r.metric] = r.value
    for sample, metrics in per.items():
        expect = {f"QC_featureCount_{s}": 0 for s in qc.ASSIGNMENT_STATUSES}
        for (s, _q), (status, _g) in want.items():
            if s == sample:
                expect[f"QC_featureCount_{status}"] += 1
        assert metrics == expect


def test_overlap_modes_match_per_base_sets(spark, dataset):
    d, al, ex = dataset
    want = brute.overlap_modes(al, ex)
    got = {(r["mode"], r.sample, r.gene): r["count"] for r in quantify.count_reads_by_overlap_mode(spark, d).collect()}
    assert got == want


def test_hand_worked_overlap_cases(spark):
    ex = spark.createDataFrame([("A", "c1", 100, 200, "+"), ("B", "c1", 180, 300, "+")],
                               "gene string, contig string, start_pos long, end_pos long, strand string")
    reads = [("s_part0.fq.gz", "r1", 0, "c1", 110, 255, "50M", "=", 0, 0, ""),
             ("s_part0.fq.gz", "r2", 0, "c1", 170, 255, "50M", "=", 0, 0, ""),
             ("s_part0.fq.gz", "r3", 0, "c1", 301, 255, "50M", "=", 0, 0, ""),
             ("s_part0.fq.gz", "r4", 0, "c1", 300, 255, "50M", "=", 0, 0, "")]
    al = spark.createDataFrame(reads, "chunk string, qname string, flag int, rname string, pos long, mapq int, "
                                      "cigar string, rnext string, pnext long, tlen long, tags string")
    got = {r.qname: (r.status, r.gene) for r in counting.assign_fragments(al, ex).collect()}
    assert got == {"r1": ("assigned", "A"), "r2": ("unassigned_ambiguity", None),
                   "r3": ("unassigned_nofeatures", None), "r4": ("assigned", "B")}
    one = spark.createDataFrame([("A", "c1", 100, 200, "+")], ex.schema)
    al2 = spark.createDataFrame([("s_part0.fq.gz", "q", 0, "c1", 190, 255, "21M", "=", 0, 0, "")], al.schema)
    f = counting.overlap_mode_fragments(al2, one).first()
    assert (f.union_gene, f.strict_gene, f.nonempty_gene) == ("A", None, "A")


def test_fill_zero_and_cpm(spark, sf001):
    filled = quantify.fill_zero_counts(spark, sf001)
    samples = qc.samples_of(table(spark, sf001, "alignments")).count()
    genes = gtf_exons(table(spark, sf001, "annotations")).select("gene").distinct().count()
    assert filled.count() == samples * genes
    counted = quantify.count_reads_per_gene(spark, sf001).agg(F.sum("count")).first()[0]
    assert filled.agg(F.sum("count")).first()[0] == counted
    cpm = matrix.normalize_cpm(filled).groupBy("sample").agg(F.sum("cpm").alias("t")).collect()
    for r in cpm:
        assert abs(r.t - 1e6) < 1e-3


def test_matrix_absent_cells_are_null(spark):
    rows = spark.createDataFrame([("s1", "g", 2), ("s1", "g", 3), ("s2", "h", 0)], "sample string, gene string, count long")
    summed = rows.groupBy("sample", "gene").agg(F.sum("count").alias("count"))
    arr = {r.gene: r["values"] for r in matrix.expression_arrays(summed, rows.select("sample")).collect()}
    assert arr == {"g": [5, None], "h": [None, 0]}


def test_merge_after_a_stopped_attempt(spark):
    root = session.fresh_folder(spark, "merge")
    rows = lambda *r: spark.createDataFrame(r, "sample string, kind string, name string, value long")
    analysis.write_counts_version(spark, root, rows(("a", "count", "g", 1), ("b", "count", "g", 2)))
    fs.write_text(spark, f"{root}/v00000002/part-0.parquet", "half a file")  # a stopped attempt, made up for the test
    for _ in range(2):
        merged = analysis.merge_samples(spark, root, rows(("b", "count", "h", 3), ("c", "count", "g", 4)))
        assert sorted(map(tuple, merged.collect())) == [("a", "count", "g", 1), ("b", "count", "h", 3), ("c", "count", "g", 4)]


def test_sum_of_chunk_partials_equals_whole(spark, sf001):
    whole = {(r.sample, r.gene): r["count"] for r in quantify.count_reads_per_gene(spark, sf001).collect()}
    parts = {(r.sample, r.gene): r["count"] for r in quantify.sum_chunk_counts(spark, sf001).collect()}
    assert parts == whole


def test_analysis_refuses_existing_output(spark, sf0001, tmp_path):
    al = table(spark, sf0001, "alignments")
    ex = gtf_exons(table(spark, sf0001, "annotations"))
    out = str(tmp_path / "run")
    first = analysis.run_analysis(spark, al, ex, out).count()
    assert first > 0
    with pytest.raises(FileExistsError):
        analysis.run_analysis(spark, al, ex, out)


def test_resumable_run_equals_single_run(spark, sf001, tmp_path):
    al = table(spark, sf001, "alignments")
    ex = gtf_exons(table(spark, sf001, "annotations"))
    single = {(r.sample, r.kind, r.name): r.value for r in analysis.quantify(al, ex).collect()}
    out = str(tmp_path / "resumable")
    assert analysis.run_resumable(spark, al, ex, out, chunks_per_batch=1, max_batches=1) is None
    final = analysis.run_resumable(spark, al, ex, out, resume=True, chunks_per_batch=1)
    rows = final.collect()
    assert len(rows) == len({(r.sample, r.kind, r.name) for r in rows})
    assert {(r.sample, r.kind, r.name): r.value for r in rows} == single
    with pytest.raises(FileExistsError):
        analysis.run_resumable(spark, al, ex, out)


def test_matrix_csv_lines(spark, sf0001, tmp_path):
    al = table(spark, sf0001, "alignments")
    ex = gtf_exons(table(spark, sf0001, "annotations"))
    long = analysis.run_analysis(spark, al, ex, str(tmp_path / "m"))
    lines = [r.value for r in spark.read.text(str(tmp_path / "m" / "samples_expression.csv")).collect()]
    samples = sorted(r.sample for r in long.select("sample").distinct().collect())
    assert lines[0] == "," + ",".join(samples)
    genes = [ln.split(",")[0] for ln in lines[1:]]
    assert genes == sorted(genes)
    df = long.filter("kind = 'count'").toPandas()
    want = df.pivot(index="name", columns="sample", values="value").sort_index()
    for ln in lines[1:3]:
        parts = ln.split(",")
        assert [int(x) for x in parts[1:]] == [int(want.loc[parts[0], s]) for s in samples]
    assert isinstance(want, pd.DataFrame)


def test_fractional_counts_match_brute_force(spark, dataset):
    d, al, ex = dataset
    want = brute.fractional(al, ex)
    got = {(r.sample, r.gene): r["count"] for r in quantify.count_multimappers_fractional(spark, d).collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-9


def test_mapping_qc_matches_brute_force(spark, dataset):
    d, al, _ex = dataset
    got = {(r.sample, r.metric): r.value for r in quantify.mapping_qc(spark, d).collect()}
    assert got == brute.mapping(al)


def test_stranded_counts_match_brute_force(spark, dataset):
    d, al, ex = dataset
    got = {}
    for r in quantify.count_reads_per_gene_stranded(spark, d).collect():
        got[(r.strandedness, r.sample, r.gene)] = r["count"]
    for s in ("forward", "reverse"):
        want = brute.counts(brute.assign(al, ex, strand=s))
        assert {(k[1], k[2]): v for k, v in got.items() if k[0] == s} == want


def test_base_regions_match_per_base_classes(spark, dataset):
    d, al, _ex = dataset
    want = brute.base_regions(al, _pd(spark, d, "refflat"))
    got = {(r.sample, r.metric): r.value for r in quantify.base_region_qc(spark, d).collect()}
    assert got == want


def test_splice_metrics_match_brute_force(spark, dataset):
    d, al, _ex = dataset
    tiles = table(spark, d, "genome_tiles").dropDuplicates(["contig", "start_pos"]).toPandas()
    genome = {c: "".join(g.sort_values("start_pos")["seq"]).upper() for c, g in tiles.groupby("contig")}
    want = brute.splices(al, genome, _pd(spark, d, "refflat"))
    got = {(r.sample, r.metric): r.value for r in quantify.splice_junction_qc(spark, d).collect()}
    assert got == want


def test_strand_metrics_match_brute_force(spark, dataset):
    d, al, _ex = dataset
    rf = _pd(spark, d, "refflat")
    got = {}
    for r in quantify.strand_qc(spark, d).collect():
        got.setdefault(r.specificity, {})[(r.sample, r.metric)] = r.value
    for spec in qc.SPECIFICITIES:
        assert got[spec] == brute.strand_metrics(al, rf, spec)


def test_junction_table_matches_brute_force(spark, dataset):
    d, al, _ex = dataset
    tiles = table(spark, d, "genome_tiles").dropDuplicates(["contig", "start_pos"]).toPandas()
    genome = {c: "".join(g.sort_values("start_pos")["seq"]).upper() for c, g in tiles.groupby("contig")}
    want = brute.junction_table(al, genome, _pd(spark, d, "refflat"))
    got = {(r.sample, r.contig, r.intron_start, r.intron_end): (r.motif, r.annotated, r.unique_reads, r.multi_reads)
           for r in quantify.splice_junction_table(spark, d).collect()}
    assert got == want
