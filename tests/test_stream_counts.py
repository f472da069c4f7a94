"""The aggregation that the counting stream keeps gives every fragment the batch rules' gene."""

from loomseq.operators import counting
from loomseq.streaming.gene_counts import ALIGNMENT_SCHEMA, assigned_genes


def test_stream_and_batch_assign_the_same_gene(spark):
    # Made-up genes and alignments: A and B overlap at 150 to 200, C lies apart.
    exons = spark.createDataFrame([("A", "chr1", "+", 100, 200), ("B", "chr1", "-", 150, 300), ("C", "chr1", "+", 900, 999)],
                                  "gene string, contig string, strand string, start_pos long, end_pos long")

    def row(name, flag, pos, cigar="20M", nh=1, contig="chr1"):
        return ("run_part0.fastq.gz", name, flag, contig, pos, 255, cigar, "*", 0, 0, f"NH:i:{nh}")

    rows = [row("one", 0, 110), row("one", 0, 110), row("both", 65, 160), row("both", 129, 220), row("unclear", 0, 160),
            row("far", 65, 110), row("far", 129, 950), row("multi", 0, 110, nh=2), row("secondary", 256, 110), row("none", 0, 500),
            row("spliced", 0, 110, "10M780N10M"), row("unmapped", 4, 0, "*", contig="*"), row("mate", 73, 950), row("mate", 133, 0, "*", contig="*")]
    alignments = spark.createDataFrame(rows, ALIGNMENT_SCHEMA)
    got = {r.qname: r.gene for r in assigned_genes(alignments, exons).filter("gene is not null").collect()}
    want = {r.qname: r.gene for r in counting.assign_fragments(alignments, exons).filter("gene is not null").collect()}
    assert got == want == {"one": "A", "both": "B", "mate": "C"}
