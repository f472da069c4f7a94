"""Resumable runs work on several batches at a time."""

import threading

from pyspark.sql import functions as F

from loomseq.plans import analysis
from loomseq.session import fresh_folder
from loomseq.sources.annotation import gtf_exons
from loomseq.streaming.gene_counts import ALIGNMENT_SCHEMA


def test_batches_of_a_resumable_run_overlap(spark, monkeypatch):
    both_started = threading.Barrier(2, timeout=120)
    quantify = analysis.quantify

    def meet(*args, **kwargs):
        both_started.wait()
        return quantify(*args, **kwargs)

    # Made-up reads in two chunks of one sample, on two made-up genes.
    rows = [(f"ZRR1_part{i % 2}.fastq.gz", f"r{i}", 0, "chr1", 100 * i + 1, 255, "50M", "*", 0, 0, "NH:i:1") for i in range(9)]
    al = spark.createDataFrame(rows, ALIGNMENT_SCHEMA)
    genes = [("chr1", "x", "exon", start, start + 299, ".", "+", ".", f'gene_id "{g}"; gene_name "{g}"; transcript_id "{g}";')
             for g, start in (("A", 1), ("B", 501))]
    exons = gtf_exons(spark.createDataFrame(genes, "contig string, source string, feature string, start_pos long, end_pos long, "
                                                   "score string, strand string, frame string, attributes string"))
    out = fresh_folder(spark, "overlap")
    monkeypatch.setattr(analysis, "quantify", meet)
    long = analysis.run_resumable(spark, al, exons, out, chunks_per_batch=1)
    assert {r.name: r.value for r in long.filter("kind = 'count'").collect()} == {"A": 3, "B": 3}
    assert {r.value for r in long.filter("name like '%nofeatures'").collect()} == {3}
