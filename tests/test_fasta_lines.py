"""Lines of bases are joined while a FASTA file is read."""

from loomseq.sources import fasta


def test_few_rows_hold_many_short_lines(spark, tmp_path):
    # Made-up contigs: one long, one without bases, one with blank lines and line ends of another system.
    text = ">long a\n" + "ACGTN\n" * 30_000 + ">none\n>mixed\tb\r\nAC\r\n\r\nGT\r\n"
    (tmp_path / "a.fa").write_bytes(text.encode())
    (tmp_path / "b.fa").write_text(">other\nTT\nAA")
    paths = [str(tmp_path / name) for name in ("a.fa", "b.fa")]
    assert fasta.fasta_lines(spark, paths).count() < 30
    tiles = {(r.contig, r.start_pos): r.seq for r in fasta.read_fasta(spark, paths, width=100_000).collect()}
    assert tiles == {("long", 1): "ACGTN" * 20_000, ("long", 100_001): "ACGTN" * 10_000, ("mixed", 1): "ACGT", ("other", 1): "TTAA"}
