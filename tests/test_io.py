"""Write/read round trips: chunks, FASTQ files, FASTA tiles, SAM text."""

import gzip
import os

from loomseq.plans import reads
from loomseq.sinks import fastq as fastq_sink
from loomseq.sources.chunks import read_chunks
from loomseq.sources.fasta import read_fasta
from loomseq.sources.fastq import read_fastq
from loomseq.sources.sam import read_sam
from loomseq.tables import table


def _key(r):
    # A missing mate 2 is written as empty fields and reads back empty.
    return (r.sample, r.r1.header, r.r1.seq, r.r1.qual, "" if r.r2 is None else r.r2.seq)


def test_chunk_layout_and_dropped_lines(spark, tmp_path):
    folder = tmp_path / "c"
    folder.mkdir()
    # Made-up chunk: the third paired line lost its last field.
    lines = ["@a\tAC\t+\tII\t@a\tGT\t+\tII", "@b\tAC\t+\t\"I\t@b\tGT\t+\tII", "@c\tAC\t+\tII\t@c\tGT\t+"]
    with gzip.open(folder / "s_1_part0.fastq.gz", "wt") as fh:
        fh.write("\n".join(lines))
    good, dropped = read_chunks(spark, str(folder))
    rows = sorted(good.collect(), key=lambda r: r.r1.header)
    assert [r.r1.header for r in rows] == ["@a", "@b"] and rows[1].r1.qual == '"I'
    assert rows[0].sample == "s_1"
    assert dropped.first().dropped_lines == 1


def test_fastq_export_round_trip(spark, sf0001, tmp_path):
    frags = reads.load_fastq_pairs(spark, sf0001)
    text = fastq_sink.fastq_records_text(frags)
    out = str(tmp_path / "fq")
    fastq_sink.write_fastq(text, out, compression="none")
    paths = []
    for root, _dirs, files in os.walk(out):
        paths += [os.path.join(root, f) for f in files if f.startswith("part-") and not f.endswith(".crc")]
    back = read_fastq(spark, paths)
    assert back.count() == text.count()
    want = sorted((r.r1.header, r.r1.seq) for r in frags.collect())
    mate1 = [p for p in paths if "mate=1" in p]
    got = sorted((r.header, r.seq) for r in read_fastq(spark, mate1).collect())
    assert got == sorted((h, s if s is not None else "") for h, s in want)


def test_fasta_tiles_round_trip(spark, sf001, tmp_path, small_ranges):
    tiles = table(spark, sf001, "genome_tiles").dropDuplicates(["contig", "start_pos"]).toPandas()
    path = tmp_path / "g.fa"
    with open(path, "w") as fh:
        for contig, g in tiles.sort_values(["contig", "start_pos"]).groupby("contig", sort=True):
            seq = "".join(g["seq"])
            fh.write(f">{contig} made-up description\n")
            for i in range(0, len(seq), 60):
                fh.write(seq[i:i + 60] + "\n")
    got = read_fasta(spark, [str(path)], width=1000).toPandas()
    a = sorted(map(tuple, got[["contig", "start_pos", "seq"]].values.tolist()))
    b = sorted(map(tuple, tiles[["contig", "start_pos", "seq"]].values.tolist()))
    assert a == b


def test_read_sam_text(spark, tmp_path):
    path = tmp_path / "c_part0.sam"
    path.write_text("@HD\tVN:1.6\nq1\t0\tchr1\t100\t255\t10M\t*\t0\t0\tACGTACGTAC\tIIIIIIIIII\tNH:i:2\tHI:i:1\n")
    r = read_sam(spark, str(path)).first()
    assert (r.chunk, r.qname, r.flag, r.pos, r.cigar, r.tags) == ("c_part0.sam", "q1", 0, 100, "10M", "NH:i:2\tHI:i:1")
