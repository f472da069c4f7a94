"""loomseq: RNA-seq read processing and gene quantification as Spark DataFrame jobs.

The package turns raw sequencing inputs (FASTQ records, SAM alignments, GTF and
refFlat annotations, genome tiles, tool reports) into per-sample gene counts and
quality-control metrics.  Every step is a plain ``DataFrame -> DataFrame``
function or a ``Column`` helper, so Spark's optimizer plans the whole job.

Sub-packages:

* ``functions``  - scalar column helpers (sample names, Phred decoding, CIGAR).
* ``sources``    - readers for manifests, FASTQ, chunks, FASTA, GTF, refFlat, SAM
                   and tool reports.
* ``sinks``      - chunk, FASTQ and CSV matrix writers.
* ``operators``  - trimming, pairing, interval joins, counting, QC, alignment.
* ``plans``      - whole jobs over a folder of tables: split, preprocess,
                   analysis.
* ``streaming``  - Structured Streaming versions of counting and validation.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
